"""Fitting samples: the texts of a bounded number of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn_from: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without a label, and those for which
    ``learn_from`` (a condition on ``doc_id``) does not hold, are left
    out. The chosen labels are sent to every task: ``rows`` bounds their
    size.
    """
    usable = labels.filter(F.col(label).isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    chosen = usable.select("doc_id", F.col(label).alias("label")).distinct().orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Run a user's Python text model over a table or stream, row failures isolated.

``model_enrich`` appends a label and an error column. The model is built
once per task by ``scorer_factory`` (not once per row, and never on the
driver), and is then applied to Arrow batches in ``mapInPandas``. A row
whose scoring raises or gives no label gets ``fallback`` as its label and
what went wrong in ``error``; its neighbours are unaffected. On a stream, use it inside
``foreachBatch`` or directly: ``mapInPandas`` is stateless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chorus.functions.shipping import ship_by_value


def model_enrich(
    df: DataFrame,
    scorer_factory: Callable[[], Callable[[str | None], str]],
    text_col: str = "body",
    fallback: str = "undefined",
    label_col: str = "label",
    error_col: str = "error",
) -> DataFrame:
    """``df`` with ``label_col`` and ``error_col`` appended."""
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(label_col, T.StringType()), T.StructField(error_col, T.StringType())]
    )

    def run(batches):
        score = scorer_factory()
        for batch in batches:
            labels, errors = [], []
            for text in batch[text_col].tolist():
                try:
                    label = score(text)
                    labels.append(fallback if label is None else label)
                    errors.append("the model gave no label" if label is None else None)
                except Exception as e:  # isolate the row, keep going
                    labels.append(fallback)
                    errors.append(f"{type(e).__name__}: {e}")
            batch[label_col] = labels
            batch[error_col] = errors
            yield batch

    return df.mapInPandas(run, schema)


ship_by_value(__name__)

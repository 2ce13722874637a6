"""State for every comment id, kept and visited in groups of neighbouring ids.

Calling Python costs far more than following one record. Comments are keyed
by line number, so ids that arrive together are mostly neighbours: a call
takes ``SPAN`` ids in a row, with their state in one entry. An entry never
holds more ids than that, so a trigger's work still depends on its own
records only, not on how many came before. An entry is stored as bytes,
since Spark takes longer to convert its many small rows than to follow them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from chorus.functions.shipping import ship_by_value

SPAN_BITS = 11
SPAN = 1 << SPAN_BITS


def _follow(step: Callable, inputs: list[str], outputs: list[str]):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = pickle.loads(state.get[0]) if state.exists else {}
        arrived = {}
        for batch in batches:
            for id, *record in zip(*(batch[name].tolist() for name in ["id", *inputs])):
                arrived.setdefault(None if key[0] is None else int(id), []).append(record)
        rows, changed = [], False
        for id, records in arrived.items():
            before = kept.get(id)
            now, found = step(records, before)
            if now is not before:
                kept[id], changed = now, True
            rows += [(id, *row) for row in found]
        if changed:
            state.update((pickle.dumps(kept),))
        if rows:
            yield pd.DataFrame(rows, columns=["id", *outputs])

    return follow


def follow_ids(stream: DataFrame, step: Callable, output: str) -> DataFrame:
    """Run ``step`` for each id that has new records in a trigger.

    ``step(records, before)`` gets the id's new records, without the id, and
    what was kept for it, None at first. It returns what to keep now, the
    same object if nothing changes, and a list of rows to put out. What is
    kept may hold plain Python values only. ``output`` are the columns of the
    rows, without the ``id``, which comes first in the result.
    """
    inputs = [name for name in stream.columns if name != "id"]
    names = StructType.fromDDL(output).names
    groups = stream.withColumn("span", F.shiftright("id", SPAN_BITS)).groupBy("span")
    return groups.applyInPandasWithState(
        _follow(step, inputs, names), f"id long, {output}", "held binary", "update", GroupStateTimeout.NoTimeout
    )


ship_by_value(__name__)

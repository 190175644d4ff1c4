"""Join helpers: size-checked broadcast, left-join spines and rows dealt out by person."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup broadcast to every task; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 500_000


_checked: dict[tuple[int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, once per distinct plan in a
    process (keyed by the plan's semantic hash).  A larger table is returned
    unchanged, so the join falls back to a shuffle (and adaptive execution may
    still broadcast it if its runtime size turns out small).  Use it for
    lookups read from tables; leave derived tables to adaptive execution.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _checked:
        _checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _checked[key] else df


def left_join_all(spine: DataFrame, others: list[DataFrame], on: str | list[str]) -> DataFrame:
    """Fold of left joins onto a spine that is unique on ``on``.

    Every input is keyed by the same column, so the sort-merge joins share
    one hash partitioning and the chain adds no extra shuffle per step.
    """
    return reduce(lambda acc, df: acc.join(df, on=on, how="left"), others, spine)


#: Records of one task when persons' histories are worked on. Histories shrink a hundredfold when they are moved, so tasks
#: sized by what was moved would hold gigabytes.
HISTORY_ROWS = 100_000


def dealt_by_person(rows: DataFrame, records: int, key: str = "person_id") -> DataFrame:
    """``rows`` with each person's in one partition, in as many partitions as ``records`` fill.

    Aggregates, windows and joins by person, or by person and more, then move nothing again.
    """
    return rows.repartition(max(1, math.ceil(records / HISTORY_ROWS)), key)

"""Index-relative window features for events and labs, and the wide matrix.

Event features count distinct days (or day-concept pairs) per person and
feature overall and in five windows around the index date, weight the days
by closeness to and time after the index date, and take differences between
adjacent windows.  Lab features count results and average values per test in
four windows.  All statistics of one family come from one conditional
aggregation, so the number of shuffles does not grow with the number of
windows.  A person's matrix row is built once, from a map of its features'
arrays of statistics, instead of with one aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.events import within_days

#: Event windows on covid_days, as inclusive (low, high) bounds; None is open.
EVENT_WINDOWS = (("before", None, -8), ("during", -7, 7), ("after", 8, 28), ("b1w", -7, -1), ("a1w", 0, 7))
#: Event window differences, later minus earlier.
EVENT_DELTAS = (("a1w_vs_b1w", "a1w", "b1w"), ("after_vs_during", "after", "during"),
                ("during_vs_before", "during", "before"), ("after_vs_before", "after", "before"))
COUNT_COLUMNS = ["total"] + [w[0] for w in EVENT_WINDOWS]
WEIGHT_COLUMNS = ["weight_sum", "weight_max"]
DELTA_COLUMNS = [d[0] for d in EVENT_DELTAS]
EVENT_STATS = COUNT_COLUMNS + WEIGHT_COLUMNS + DELTA_COLUMNS

#: Lab windows on covid_days, inclusive bounds; the last has no upper bound.
LAB_WINDOWS = (("bc", None, -1), ("bc7", -7, -1), ("w1", 0, 6), ("w2_4", 7, None))
LAB_COUNT_COLUMNS = [f"n_{w[0]}" for w in LAB_WINDOWS]
LAB_VALUE_COLUMNS = [f"v_{w[0]}" for w in LAB_WINDOWS]
LAB_COUNT_DELTAS = [f"n_{a[0]}_minus_{b[0]}" for a, b in zip(LAB_WINDOWS, LAB_WINDOWS[1:])]
LAB_VALUE_DELTAS = [f"v_{a[0]}_minus_{b[0]}" for a, b in zip(LAB_WINDOWS, LAB_WINDOWS[1:])]


def day_weight(days: Column, horizon: int = 28, lead: int = -7, late: float = 10.0, early: float = 0.5) -> Column:
    """Weight of an event day: ``late`` after the horizon, ``10^(d/horizon)`` from ``lead`` to the
    horizon, ``early`` before ``lead`` or without an index date."""
    return (F.when(days > horizon, F.lit(late))
            .when(days >= lead, F.pow(F.lit(10.0), days / F.lit(float(horizon))))
            .otherwise(F.lit(early)))


def event_window_features(tagged: DataFrame, keys: list[str] | None = None, by_concept: bool = False) -> DataFrame:
    """All twelve event statistics per (keys, feature_id).

    ``by_concept`` counts distinct (day, concept) pairs instead of days;
    weights always use distinct days.  Rows without a feature are ignored.
    The first aggregation (to one row per key, feature and day) combines
    map-side, so a heavy person is reduced before its rows move.
    """
    keys = list(keys or ["person_id"])
    rows = tagged.where(F.col("feature_id").isNotNull())
    grain = keys + ["feature_id", "date", "covid_days"]
    if by_concept:
        daily = rows.groupBy(*grain).agg(F.count_distinct("concept_id").alias("_n"))
    else:
        daily = rows.select(*grain).distinct().withColumn("_n", F.lit(1))
    d = F.col("covid_days")
    n = F.col("_n")
    weight = F.when(d.isNotNull(), day_weight(d))
    has_undated = F.max(d.isNull().cast("int")) == 1
    aggs = [F.sum(F.when(F.col("date").isNotNull(), n).otherwise(0)).cast("bigint").alias("total")]
    aggs += [F.sum(F.when(within_days(d, lo, hi), n).otherwise(0)).cast("bigint").alias(name)
             for name, lo, hi in EVENT_WINDOWS]
    aggs += [(F.coalesce(F.sum(weight), F.lit(0.0)) + F.when(has_undated, 0.5).otherwise(0.0)).alias("weight_sum"),
             F.greatest(F.max(weight), F.when(has_undated, F.lit(0.5))).alias("weight_max")]
    stats = daily.groupBy(*keys, "feature_id").agg(*aggs)
    return stats.withColumns({name: F.col(a) - F.col(b) for name, a, b in EVENT_DELTAS})


def lab_window_features(labs: DataFrame, keys: list[str] | None = None, empty_value: float = 0.0) -> DataFrame:
    """Counts, means and adjacent-window differences per (keys, test).

    Rows need a test and a day relative to the index date; every such day
    falls in at least one window.  An empty window's mean is ``empty_value``.
    """
    keys = list(keys or ["person_id"])
    d = F.col("covid_days")
    rows = labs.where(F.col("measurement_concept_id").isNotNull() & d.isNotNull())
    aggs = []
    for name, lo, hi in LAB_WINDOWS:
        inside = within_days(d, lo, hi)
        aggs.append(F.count_if(inside).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.avg(F.when(inside, F.col("value_as_number"))), F.lit(empty_value))
                    .alias(f"v_{name}"))
    stats = rows.groupBy(*keys, "measurement_concept_id").agg(*aggs)
    return stats.withColumns(lab_deltas())


def lab_deltas() -> dict[str, Column]:
    """Differences between adjacent lab windows, earlier minus later, by column name."""
    return {f"{kind}_{a}_minus_{b}": F.col(f"{kind}_{a}") - F.col(f"{kind}_{b}")
            for (a, _, _), (b, _, _) in zip(LAB_WINDOWS, LAB_WINDOWS[1:]) for kind in "nv"}


def long_entries(stats: DataFrame, keys: list[str], id_col: str, columns: list[str]) -> DataFrame:
    """Turn wide statistics into ``(keys, name, value)`` with ``name = <id>_<column>``."""
    entries = F.array(*[F.struct(F.concat(F.col(id_col).cast("string"), F.lit("_" + c)).alias("name"),
                                 F.col(c).cast("double").alias("value")) for c in columns])
    return stats.select(*keys, F.inline(entries))


def widen(spine: DataFrame, entries: DataFrame, keys: list[str], names: list[str],
          fill: float = 0.0) -> DataFrame:
    """Add one column per name to ``spine`` from long ``(keys, name, value)`` entries.

    Each key's entries are gathered once into a map (bounded by the number of
    selected columns) and projected, so the plan has one shuffle and one
    aggregate however many columns there are.  Missing values become ``fill``.
    """
    wanted = entries.where(F.col("name").isin(names))
    maps = wanted.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("_m"))
    joined = spine.join(maps, keys, "left")
    text = lambda name: "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return joined.selectExpr(*map(quoted, spine.columns),
                             *[f"coalesce(_m[{text(n)}], {float(fill)}D) AS {quoted(n)}" for n in names])


def quoted(name: str) -> str:
    """A column name as it stands in SQL text, which is parsed much faster than hundreds of column objects are made."""
    return "`" + name.replace("`", "``") + "`"


def statistic_blocks(stats: DataFrame, keys: list[str], id_col: str, kinds: dict[str, list[str]]) -> DataFrame:
    """``(keys, block, numbers)``: for each row and kind, the kind's columns as one array named ``<kind>:<id>``."""
    blocks = [F.struct(F.concat(F.lit(kind + ":"), F.col(id_col).cast("string")).alias("block"),
                       F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]).alias("numbers"))
              for kind, columns in kinds.items()]
    return stats.select(*keys, F.inline(F.array(*blocks)))


def pack_blocks(spine: DataFrame, blocks: DataFrame, keys: list[str], layout: list[tuple[str, list, int]],
                out: str = "numbers") -> DataFrame:
    """Add to ``spine`` one array of all blocks that ``layout`` lists as ``(kind, ids, width)``, in its order.

    A key's blocks are gathered in one map, bounded by the chosen ids. A block that a key lacks is zeros.
    """
    maps = blocks.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("block", "numbers"))).alias("_m"))

    def found(width: int):
        return lambda name: F.coalesce(F.try_element_at("_m", name), F.array_repeat(F.lit(0.0), width))

    parts = [F.transform(F.lit([f"{kind}:{i}" for i in ids]), found(width)) for kind, ids, width in layout if ids]
    numbers = F.flatten(F.concat(*parts)) if parts else F.array().cast("array<double>")
    return spine.join(maps, keys, "left").select(*spine.columns, numbers.alias(out))

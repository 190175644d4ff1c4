"""The wide per-person model matrix and its presets.

A preset names how many event features and lab tests enter the matrix, whether
event days are counted per concept, and which profile columns are dropped.
Event features are ranked by their concepts' screening scores and lab tests by
how many training persons have them; only the chosen id lists (bounded by the
preset) reach the driver, to fix the matrix schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import temporal as T
from cohortlab.operators.profile import PROFILE_FEATURES

KEY_COLUMNS = ("person_id", "time_to_pasc", "pasc")
LAST_VISIT_COLUMNS = ("covid_index_to_last_visit_end", "months_from_last_visit")
FOLLOW_UP_COLUMNS = ("months_from_observation_end", "covid_index_to_observation_end",
                     "covid_index_to_last_visit_end", "months_from_last_visit", "months_from_first_visit",
                     "num_visits", "max_visit_length", "total_visit_length")


@dataclass(frozen=True)
class Preset:
    """How a member model's matrix is built and how its features are selected."""
    name: str
    n_event_features: int
    n_lab_counts: int
    n_lab_values: int
    by_concept: bool = False
    drop: tuple[str, ...] = ()
    rounds: tuple[int, int] = (96, 80)
    seed: int = 0


#: The four member models of the risk ensemble.
PRESETS = {
    "model100_v1": Preset("model100_v1", 70, 9, 24, rounds=(300, 200), seed=0),
    "model100_v2": Preset("model100_v2", 70, 9, 24, drop=LAST_VISIT_COLUMNS, rounds=(222, 200), seed=2023),
    "model36": Preset("model36", 24, 5, 10, rounds=(96, 80), seed=42),
    "model_z": Preset("model_z", 24, 5, 10, by_concept=True, drop=FOLLOW_UP_COLUMNS, rounds=(96, 80), seed=0),
}


def ranked_feature_ids(scored_map: DataFrame, n: int, source: str | None = None) -> list[str]:
    """The ``n`` features whose concepts screen best (max cmi, then max MI, then id)."""
    rows = scored_map.where(F.col("feature_id").isNotNull())
    if source is not None:
        rows = rows.where(F.col("feature_source") == source)
    ranked = (rows.groupBy("feature_id")
              .agg(F.max(F.coalesce("cmi", F.lit(0.0))).alias("s1"),
                   F.max(F.coalesce("mutual_information", F.lit(0.0))).alias("s2"))
              .orderBy(F.col("s1").desc(), F.col("s2").desc(), "feature_id").limit(n))
    return [r.feature_id for r in ranked.collect()]


def all_feature_ids(scored_map: DataFrame, source: str) -> list[str]:
    """Every feature id of one source, sorted (bounded by the code-set tables)."""
    rows = scored_map.where((F.col("feature_source") == source) & F.col("feature_id").isNotNull())
    return sorted(r.feature_id for r in rows.select("feature_id").distinct().collect())


def ranked_lab_ids(labs: DataFrame, persons: DataFrame, n: int, numeric: bool = False) -> list[int]:
    """The ``n`` tests held by most training persons in some window (with a value if ``numeric``)."""
    rows = labs.where(F.col("measurement_concept_id").isNotNull() & F.col("covid_days").isNotNull())
    if numeric:
        rows = rows.where(F.col("value_as_number").isNotNull())
    ranked = (rows.join(persons, "person_id", "left_semi")
              .groupBy("measurement_concept_id").agg(F.count_distinct("person_id").alias("n"))
              .orderBy(F.col("n").desc(), "measurement_concept_id").limit(n))
    return [int(r.measurement_concept_id) for r in ranked.collect()]


def event_columns(feature_ids: list[str]) -> list[str]:
    return [f"{f}_{s}" for f in feature_ids for s in T.EVENT_STATS]


def lab_columns(count_ids: list[int], value_ids: list[int]) -> list[str]:
    return ([f"{i}_{c}" for i in count_ids for c in T.LAB_COUNT_COLUMNS + T.LAB_COUNT_DELTAS]
            + [f"{i}_{c}" for i in value_ids for c in T.LAB_VALUE_COLUMNS + T.LAB_VALUE_DELTAS])


def with_statistics(spine: DataFrame, tagged: DataFrame, labs: DataFrame, feature_ids: list[str],
                    lab_count_ids: list[int], lab_value_ids: list[int], by_concept: bool = False,
                    keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """``spine`` with an array ``numbers``: the values of ``event_columns`` and then of ``lab_columns``.

    Event and lab statistics are filtered to the chosen ids before aggregation;
    the spine restores persons without them, as zeros.
    """
    keys = list(keys)
    events = T.event_window_features(tagged.where(F.col("feature_id").isin(feature_ids)), keys, by_concept)
    blocks = T.statistic_blocks(events, keys, "feature_id", {"event": T.EVENT_STATS})
    counts, values = T.LAB_COUNT_COLUMNS + T.LAB_COUNT_DELTAS, T.LAB_VALUE_COLUMNS + T.LAB_VALUE_DELTAS
    lab_ids = sorted(set(lab_count_ids) | set(lab_value_ids))
    if lab_ids:
        lab_stats = T.lab_window_features(labs.where(F.col("measurement_concept_id").isin(lab_ids)), keys)
        blocks = blocks.unionByName(T.statistic_blocks(lab_stats, keys, "measurement_concept_id",
                                                       {"count": counts, "value": values}))
    return T.pack_blocks(spine, blocks, keys, [("event", feature_ids, len(T.EVENT_STATS)),
                                               ("count", lab_count_ids, len(counts)), ("value", lab_value_ids, len(values))])


def unpack(packed: DataFrame, keep: list[str], places: dict[str, int]) -> DataFrame:
    """One column per name from its place in the array ``numbers``, after the columns to keep."""
    return packed.selectExpr(*map(T.quoted, keep), *[f"numbers[{i}] AS {T.quoted(n)}" for n, i in places.items()])


def feature_matrix(profile: DataFrame, tagged: DataFrame, labs: DataFrame, feature_ids: list[str],
                   lab_count_ids: list[int], lab_value_ids: list[int], by_concept: bool = False,
                   drop: tuple[str, ...] = (), keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Profile plus event- and lab-window features, minus ``drop``, zero-filled: one column per feature."""
    spine = profile.drop(*[c for c in drop if c in profile.columns])
    names = event_columns(feature_ids) + lab_columns(lab_count_ids, lab_value_ids)
    rows = with_statistics(spine, tagged, labs, feature_ids, lab_count_ids, lab_value_ids, by_concept, keys)
    return unpack(rows, spine.columns, {n: i for i, n in enumerate(names)})


def packed_matrix(profile: DataFrame, tagged: DataFrame, labs: DataFrame, feature_ids: list[str],
                  lab_count_ids: list[int], lab_value_ids: list[int], by_concept: bool = False) -> DataFrame:
    """Keys, labels and one array ``numbers``: the profile's model columns, then event and lab statistics.

    Models read this form: a table of hundreds of columns takes longer to plan than to compute.
    An unknown profile value is NaN.
    """
    rows = with_statistics(profile, tagged, labs, feature_ids, lab_count_ids, lab_value_ids, by_concept)
    own = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in model_columns(profile)])
    return rows.select(*KEY_COLUMNS, F.concat(own, "numbers").alias("numbers"))


def model_columns(matrix: DataFrame) -> list[str]:
    """Feature columns of a matrix: everything but keys and labels."""
    return [c for c in matrix.columns if c not in KEY_COLUMNS and c not in ("split", "scenario_id", "snapshot_date")]


def profile_columns(matrix: DataFrame) -> list[str]:
    return [c for c in model_columns(matrix) if c in PROFILE_FEATURES]

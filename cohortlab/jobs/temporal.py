"""Jobs for event-window and lab-window features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import temporal as T
from cohortlab.plans.prepare import PreparedTables

_EVENT_STATS = """event_days AS (
  SELECT DISTINCT person_id, feature_id, date, covid_days FROM tagged WHERE feature_id IS NOT NULL),
event_stats AS (
  SELECT person_id, feature_id,
         count(date) AS total,
         count(*) FILTER (WHERE covid_days < -7) AS before,
         count(*) FILTER (WHERE covid_days BETWEEN -7 AND 7) AS during,
         count(*) FILTER (WHERE covid_days > 7 AND covid_days <= 28) AS after,
         count(*) FILTER (WHERE covid_days >= -7 AND covid_days < 0) AS b1w,
         count(*) FILTER (WHERE covid_days BETWEEN 0 AND 7) AS a1w
  FROM event_days GROUP BY person_id, feature_id),
event_weights AS (
  SELECT person_id, feature_id, sum(w) AS weight_sum, max(w) AS weight_max FROM (
    SELECT DISTINCT person_id, feature_id, covid_days,
           CASE WHEN covid_days > 28 THEN 10.0 WHEN covid_days >= -7 THEN pow(10.0, covid_days / 28.0)
                ELSE 0.5 END AS w
    FROM tagged WHERE feature_id IS NOT NULL)
  GROUP BY person_id, feature_id)"""

_LAB_STATS = """lab_stats AS (
  SELECT person_id, measurement_concept_id,
         count(*) FILTER (WHERE covid_days < 0) AS n_bc,
         count(*) FILTER (WHERE covid_days >= -7 AND covid_days < 0) AS n_bc7,
         count(*) FILTER (WHERE covid_days >= 0 AND covid_days < 7) AS n_w1,
         count(*) FILTER (WHERE covid_days >= 7) AS n_w2_4,
         coalesce(avg(value_as_number) FILTER (WHERE covid_days < 0), 0) AS v_bc,
         coalesce(avg(value_as_number) FILTER (WHERE covid_days >= -7 AND covid_days < 0), 0) AS v_bc7,
         coalesce(avg(value_as_number) FILTER (WHERE covid_days >= 0 AND covid_days < 7), 0) AS v_w1,
         coalesce(avg(value_as_number) FILTER (WHERE covid_days >= 7), 0) AS v_w2_4
  FROM labs WHERE measurement_concept_id IS NOT NULL AND covid_days IS NOT NULL
  GROUP BY person_id, measurement_concept_id)"""

#: Distinct event days per person and feature, overall and in five windows.
TEMPORAL_PHASE_COUNTS_SQL = "WITH " + Q.TAGGED + ",\n" + _EVENT_STATS + " SELECT * FROM event_stats"
#: Sum and maximum of day weights per person and feature.
TEMPORAL_WEIGHTS_SQL = "WITH " + Q.TAGGED + ",\n" + _EVENT_STATS + " SELECT * FROM event_weights"
#: Later-minus-earlier window differences per person and feature.
TEMPORAL_PHASE_DELTAS_SQL = ("WITH " + Q.TAGGED + ",\n" + _EVENT_STATS + """ SELECT person_id, feature_id,
  a1w - b1w AS a1w_vs_b1w, after - during AS after_vs_during, during - before AS during_vs_before,
  after - before AS after_vs_before FROM event_stats""")
#: Lab result counts per person, test and window.
LAB_WINDOW_COUNTS_SQL = ("WITH " + Q.LABS + ",\n" + _LAB_STATS
                         + " SELECT person_id, measurement_concept_id, n_bc, n_bc7, n_w1, n_w2_4 FROM lab_stats")
#: Lab value means per person, test and window.
LAB_WINDOW_MEANS_SQL = ("WITH " + Q.LABS + ",\n" + _LAB_STATS
                        + " SELECT person_id, measurement_concept_id, v_bc, v_bc7, v_w1, v_w2_4 FROM lab_stats")
#: Earlier-minus-later lab window differences.
LAB_WINDOW_DELTAS_SQL = ("WITH " + Q.LABS + ",\n" + _LAB_STATS + """ SELECT person_id, measurement_concept_id,
  n_bc - n_bc7 AS n_bc_minus_bc7, n_bc7 - n_w1 AS n_bc7_minus_w1, n_w1 - n_w2_4 AS n_w1_minus_w2_4,
  v_bc - v_bc7 AS v_bc_minus_bc7, v_bc7 - v_w1 AS v_bc7_minus_w1, v_w1 - v_w2_4 AS v_w1_minus_w2_4 FROM lab_stats""")


def _event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.event_window_features(PreparedTables(spark, data_dir).tagged_events)


def temporal_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event days per person and feature in windows around the index date."""
    return _event_stats(spark, data_dir).select("person_id", "feature_id", *T.COUNT_COLUMNS)


def temporal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness-weighted sum and maximum of feature days."""
    return _event_stats(spark, data_dir).select("person_id", "feature_id", *T.WEIGHT_COLUMNS)


def temporal_phase_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes in feature days between adjacent windows."""
    return _event_stats(spark, data_dir).select("person_id", "feature_id", *T.DELTA_COLUMNS)


def _lab_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.lab_window_features(CohortPipeline(spark, data_dir).labs)


def lab_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab result counts per person, test and window."""
    return _lab_stats(spark, data_dir).select("person_id", "measurement_concept_id", *T.LAB_COUNT_COLUMNS)


def lab_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab value means per person, test and window."""
    return _lab_stats(spark, data_dir).select("person_id", "measurement_concept_id", *T.LAB_VALUE_COLUMNS)


def lab_window_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab count and mean differences between adjacent windows."""
    return _lab_stats(spark, data_dir).select("person_id", "measurement_concept_id", *T.LAB_COUNT_DELTAS,
                                              *T.LAB_VALUE_DELTAS)

"""Jobs for index dates, infection evidence and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import episodes as E

#: First positive test per person.
INDEX_FROM_MEASUREMENT_SQL = ("WITH " + Q.CURRENT_MEMBERS + ",\n" + Q.POSITIVE_TESTS + """
  SELECT person_id, min(measurement_date) AS covid_index, count(DISTINCT measurement_date) AS n_positive_days
  FROM positive_tests WHERE measurement_date IS NOT NULL GROUP BY person_id""")
#: First narrow and broad diagnosis per person.
INDEX_FROM_DIAGNOSIS_SQL = ("WITH " + Q.CURRENT_MEMBERS + ",\n" + Q.EVENTS + """
  SELECT e.person_id, d.definition, min(e.date) AS covid_index FROM events e
  JOIN (SELECT DISTINCT concept_id, 'narrow' AS definition FROM current_members
        WHERE concept_set_name = 'Respiratory infection diagnosis narrow'
        UNION ALL SELECT DISTINCT concept_id, 'broad' FROM current_members
        WHERE concept_set_name = 'Respiratory infection diagnosis broad') d ON d.concept_id = e.concept_id
  WHERE e.date IS NOT NULL GROUP BY e.person_id, d.definition""")
#: Test and diagnosis evidence in one timeline.
INDEX_EVIDENCE_TIMELINE_SQL = "WITH " + Q.EVIDENCE + " SELECT * FROM evidence"
#: Evidence split into episodes by gaps over 92 days.
INFECTION_EPISODES_SQL = "WITH " + Q.EPISODES + " SELECT * FROM episodes"
#: Per-person episode summary.
INFECTION_EPISODE_SUMMARY_SQL = "WITH " + Q.EPISODE_SUMMARY + " SELECT * FROM episode_summary"


def index_from_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first positive respiratory virus test."""
    p = CohortPipeline(spark, data_dir)
    return E.index_from_measurement(p["measurement"], p["concept_set_members"])


def index_from_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first infection diagnosis, narrow and broad definitions."""
    p = CohortPipeline(spark, data_dir)
    return E.index_from_diagnosis(p.events, p["concept_set_members"])


def index_evidence_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive tests and diagnosis events in one flagged timeline."""
    return CohortPipeline(spark, data_dir).evidence


def infection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort persons' evidence split into episodes."""
    return CohortPipeline(spark, data_dir).episodes


def infection_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort person: episode counts, lengths, first episode dates, months to as-of."""
    return CohortPipeline(spark, data_dir).episode_summary

"""Jobs for outcome association and concept screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import association as A
from cohortlab.plans.prepare import PreparedTables

#: Training persons' distinct events with days to outcome.
EVENTS_WITH_OUTCOME_SQL = "WITH " + Q.OUTCOME_EVENTS + " SELECT * FROM outcome_events"
#: Mutual information of every training concept with the outcome.
CONCEPT_MUTUAL_INFORMATION_SQL = "WITH " + Q.CONCEPT_MI + " SELECT * FROM concept_mi"
#: Persons holding both the narrow diagnosis and the first follow-up condition.
COHORT_HAVING_ALL_SQL = ("WITH " + Q.OUTCOME_EVENTS + ",\n" + Q.SCREENING_LISTS + ",\n" + Q.HAVING_ALL
                         + " SELECT person_id FROM having_all WHERE list_id = 2")
#: Mutual information inside the narrow-diagnosis sub-cohort.
CONDITIONAL_MUTUAL_INFORMATION_SQL = (
    "WITH " + Q.OUTCOME_EVENTS + ",\n" + Q.SCREENING_LISTS + ",\n" + Q.HAVING_ALL + ",\n" + Q.CONDITIONAL_MI
    + """, names AS (SELECT concept_id, min(concept_name) AS concept_name, min(domain_id) AS domain_id
    FROM outcome_events WHERE concept_id IS NOT NULL GROUP BY concept_id)
  SELECT c.concept_id, n.concept_name, n.domain_id, c.cmi FROM cmi c JOIN names n ON n.concept_id = c.concept_id
  WHERE c.list_id = 1""")
#: Concept screening: MI plus five conditional scores and their mean.
CONCEPT_SCREENING_SQL = "WITH " + Q.SCREENING + " SELECT * FROM screening"
#: The hundred best-screened concepts.
TOP_CONCEPTS_BY_INFORMATION_SQL = ("WITH " + Q.SCREENING + """
  SELECT row_number() OVER (ORDER BY cmi DESC, mutual_information DESC, concept_id)::INT AS position,
         concept_id, concept_name, cmi, mutual_information
  FROM screening ORDER BY cmi DESC, mutual_information DESC, concept_id LIMIT 100""")

#: List of cohort_having_all: the narrow diagnosis and the first follow-up condition.
HAVING_ALL_LIST_ID = 2
#: List of conditional_mutual_information: the narrow diagnosis alone.
CONDITION_LIST_ID = 1


def events_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label training persons' distinct events with days to outcome."""
    return PreparedTables(spark, data_dir).outcome_events


def concept_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information between holding each concept and the outcome."""
    return A.concept_mutual_information(PreparedTables(spark, data_dir).outcome_events)


def cohort_having_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training persons holding every concept of the diagnosis + follow-up list."""
    prepared = PreparedTables(spark, data_dir)
    lists = prepared.pipeline.screening_lists.where(F.col("list_id") == HAVING_ALL_LIST_ID)
    return A.persons_having_all(A.held_concepts(prepared.outcome_events), lists).select("person_id")


def conditional_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information inside the sub-cohort holding the narrow diagnosis."""
    prepared = PreparedTables(spark, data_dir)
    lists = prepared.pipeline.screening_lists.where(F.col("list_id") == CONDITION_LIST_ID)
    cmi = A.conditional_mutual_information(prepared.outcome_events, lists)
    return (cmi.join(A.concept_names(prepared.outcome_events), "concept_id", "inner")
            .select("concept_id", "concept_name", "domain_id", "cmi"))


def concept_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen training concepts by MI and five conditional scores."""
    return PreparedTables(spark, data_dir).screening


def top_concepts_by_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred concepts with the highest screening score."""
    return A.top_concepts(PreparedTables(spark, data_dir).screening, 100)


def concept_prevalence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct persons per concept in the merged event log."""
    return A.concept_prevalence_approx(CohortPipeline(spark, data_dir).events)

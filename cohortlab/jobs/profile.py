"""Jobs for per-person profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import profile as P

#: Birth year and coded demographics, unknowns as 0.
PERSON_DEMOGRAPHICS_SQL = "WITH " + Q.DEMOGRAPHICS + " SELECT * FROM demographics"
#: Indicator columns for the default site list.
PERSON_SITE_ONEHOT_SQL = "SELECT person_id, " + ", ".join(
    f"CASE WHEN data_partner_id = {s} THEN 1 ELSE 0 END AS d{s}" for s in P.DEFAULT_SITES) + " FROM person"
#: Per cohort person visit summary.
PERSON_VISIT_SUMMARY_SQL = "WITH " + Q.VISITS + " SELECT * FROM visits"
#: Per cohort person latest observation end.
PERSON_OBSERVATION_PERIOD_SQL = "WITH " + Q.OBSERVATION + " SELECT * FROM observation_periods"
#: Zero-filled person profile.
PERSON_PROFILE_SQL = "WITH " + Q.PROFILE + " SELECT * FROM profile"
#: Record completeness scores.
PERSON_COMPLETENESS_SQL = "WITH " + Q.COMPLETENESS + " SELECT * FROM completeness"


def person_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth year and coded gender, race and ethnicity per person."""
    return CohortPipeline(spark, data_dir).demographics


def person_site_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site indicator columns per person."""
    return P.site_onehot(CohortPipeline(spark, data_dir)["person"])


def person_location_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer postal code of each person's place, 0 where it is unknown."""
    tables = CohortPipeline(spark, data_dir)
    return P.location_zip(tables["person"], tables["location"])


def person_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort person visit counts, lengths and recency."""
    return CohortPipeline(spark, data_dir).visits


def person_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort person latest observation-period end."""
    return CohortPipeline(spark, data_dir).observation_periods


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled profile row per cohort person."""
    return CohortPipeline(spark, data_dir).profile


def person_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record completeness score per person."""
    return CohortPipeline(spark, data_dir).completeness

"""Jobs for vaccine dose series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline

#: Distinct dose records (person, date, maker).
VACCINE_DOSES_EXTRACT_SQL = "WITH " + Q.DOSES + " SELECT * FROM doses"
#: One maker per person-day.
DOSE_SAME_DAY_RESOLVE_SQL = "WITH " + Q.DOSES + " SELECT * FROM doses_same_day"
#: Doses at least five days after the previous record.
DOSE_MIN_GAP_SQL = "WITH " + Q.DOSES + " SELECT * FROM doses_spaced"
#: Per-person series summary.
DOSE_SERIES_SQL = ("WITH " + Q.DOSES + """ SELECT person_id, vax_date_1, vax_type_1, vax_date_2, vax_type_2,
  vax_date_3, vax_type_3, vax_date_4, vax_type_4, vaccine_txn,
  date_diff('day', vax_date_1, vax_date_2)::INT AS date_diff_1_2,
  date_diff('day', vax_date_2, vax_date_3)::INT AS date_diff_2_3,
  date_diff('day', vax_date_3, vax_date_4)::INT AS date_diff_3_4,
  CASE WHEN vax_type_1 IS NOT NULL AND vax_type_2 IS NOT NULL AND vax_type_1 <> vax_type_2 THEN 1 ELSE 0 END AS switch_1_2,
  CASE WHEN vax_type_2 IS NOT NULL AND vax_type_3 IS NOT NULL AND vax_type_2 <> vax_type_3 THEN 1 ELSE 0 END AS switch_2_3,
  CASE WHEN vax_type_3 IS NOT NULL AND vax_type_4 IS NOT NULL AND vax_type_3 <> vax_type_4 THEN 1 ELSE 0 END AS switch_3_4
  FROM dose_series""")
#: Dose count and days from last dose to index per cohort person.
DOSE_TO_INDEX_SQL = "WITH " + Q.DOSES + " SELECT * FROM dose_to_index"


def vaccine_doses_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vaccine dose records from drug and procedure tables."""
    return CohortPipeline(spark, data_dir).doses


def dose_same_day_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One maker per person-day of doses."""
    return CohortPipeline(spark, data_dir).doses_same_day


def dose_min_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop doses recorded fewer than five days after the previous record."""
    return CohortPipeline(spark, data_dir).doses_spaced


def dose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person vaccine series summary."""
    return CohortPipeline(spark, data_dir).dose_series


def dose_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose count and days from last dose to index per cohort person."""
    return CohortPipeline(spark, data_dir).dose_to_index

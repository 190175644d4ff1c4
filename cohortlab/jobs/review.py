"""Jobs that build the cohort from raw records and review an extract before and after a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import episodes as E
from cohortlab.operators import review as R
from cohortlab.plans.workspace import Workspace
from cohortlab.sources.tables import Tables

_OUTCOMES = Q.CURRENT_MEMBERS + """,
outcomes AS (SELECT DISTINCT concept_id FROM current_members WHERE concept_set_name = 'Post-infection conditions')"""

#: The labelled cohort from first positive tests and outcome codes.
COHORT_BUILD_FROM_RECORDS_SQL = "WITH " + _OUTCOMES + ",\n" + Q.POSITIVE_TESTS + """,
index AS (SELECT person_id, min(measurement_date) AS covid_index FROM positive_tests
          WHERE measurement_date <> DATE '1900-01-01' GROUP BY person_id),
days AS (SELECT i.person_id, date_diff('day', covid_index, condition_start_date) AS d FROM index i
         JOIN condition_occurrence c ON c.person_id = i.person_id AND condition_start_date <> DATE '1900-01-01'
         JOIN outcomes o ON o.concept_id = c.condition_concept_id)
SELECT i.person_id, i.covid_index, coalesce(max((d > 28)::INT), 0) AS pasc_code_after_four_weeks,
       coalesce(max((d <= 28)::INT), 0) AS pasc_code_prior_four_weeks, min(d)::INT AS time_to_pasc
FROM index i JOIN person p ON p.person_id = i.person_id LEFT JOIN days d ON d.person_id = i.person_id
GROUP BY i.person_id, i.covid_index"""


def _audit_sql(table: str, key: str, concept: str, start: str, end: str | None) -> str:
    wrong_end = f"coalesce({end} < {start}, false)" if end else "false"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_records,
  count(*) FILTER (WHERE a) AS n_no_person, count(*) FILTER (WHERE b) AS n_no_concept, count(*) FILTER (WHERE c) AS n_no_date,
  count(*) FILTER (WHERE d) AS n_future, count(*) FILTER (WHERE e) AS n_end_before_start, count(*) FILTER (WHERE a OR b OR c OR d OR e) AS n_faulty
FROM (SELECT DISTINCT ON ({key}) person_id NOT IN (SELECT person_id FROM person) AS a,
        {concept} IS NULL OR {concept} NOT IN (SELECT concept_id FROM concept) AS b,
        {start} IS NULL OR {start} = DATE '1900-01-01' AS c, coalesce({start} > DATE '2023-03-31', false) AS d, {wrong_end} AS e
      FROM {table})"""


#: Counts of faulty records per event table.
RAW_EXTRACT_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(table, *columns) for table, columns in R.EVENT_TABLES.items())
#: Outcomes that only notes affirm.
OUTCOMES_ONLY_IN_NOTES_SQL = "WITH " + _OUTCOMES + """,
coded AS (SELECT DISTINCT person_id, condition_concept_id AS concept_id FROM condition_occurrence
          WHERE condition_concept_id IN (SELECT concept_id FROM outcomes))
SELECT n.person_id, m.note_nlp_concept_id AS concept_id, any_value(c.concept_name) AS concept_name, count(DISTINCT n.note_id) AS n_notes,
       min(note_date) FILTER (WHERE note_date <> DATE '1900-01-01') AS first_date,
       date_diff('day', any_value(covid_index), min(note_date) FILTER (WHERE note_date <> DATE '1900-01-01'))::INT AS covid_days,
       n.person_id IN (SELECT person_id FROM coded) AS other_coded
FROM note_nlp m JOIN outcomes o ON o.concept_id = m.note_nlp_concept_id JOIN note n ON n.note_id = m.note_id
JOIN cohort h ON h.person_id = n.person_id LEFT JOIN concept c ON c.concept_id = m.note_nlp_concept_id
WHERE term_exists AND (n.person_id, m.note_nlp_concept_id) NOT IN (SELECT (person_id, concept_id) FROM coded)
GROUP BY n.person_id, m.note_nlp_concept_id"""
#: First occurrences of each condition before and after infection.
NEW_CONDITIONS_AFTER_INFECTION_SQL = "WITH " + _OUTCOMES + """,
begun AS (SELECT c.person_id, condition_concept_id AS concept_id,
                 date_diff('day', any_value(covid_index), min(condition_start_date)) AS d
          FROM condition_occurrence c JOIN cohort h ON h.person_id = c.person_id
          WHERE condition_concept_id IS NOT NULL AND condition_start_date <> DATE '1900-01-01' GROUP BY ALL),
counts AS (SELECT concept_id, count(*) FILTER (WHERE d BETWEEN -183 AND -29) AS n_before,
                  count(*) FILTER (WHERE d BETWEEN 29 AND 183) AS n_after FROM begun GROUP BY concept_id)
SELECT k.concept_id, concept_name, n_before, n_after, n_after / nullif(n_before, 0) AS ratio,
       k.concept_id IN (SELECT concept_id FROM outcomes) AS in_outcome_set
FROM counts k LEFT JOIN concept c ON c.concept_id = k.concept_id WHERE n_before > 0 OR n_after > 0"""
#: Continuous periods of drug use.
MEDICATION_ERAS_SQL = """WITH used AS (
  SELECT DISTINCT drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date AS s,
         greatest(drug_exposure_start_date, coalesce(drug_exposure_end_date, drug_exposure_start_date + days_supply - 1)) AS e
  FROM drug_exposure WHERE drug_concept_id IS NOT NULL AND drug_exposure_start_date <> DATE '1900-01-01'),
seen AS (SELECT *, max(e) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e, drug_exposure_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM used),
eras AS (SELECT *, sum((before IS NULL OR s - before > 30)::INT) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e, drug_exposure_id) AS era FROM seen),
covered AS (SELECT person_id, drug_concept_id, era, count(DISTINCT day) AS covered_days
            FROM (SELECT person_id, drug_concept_id, era, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM eras) GROUP BY ALL)
SELECT person_id, drug_concept_id, min(s) AS era_start, max(e) AS era_end, count(*) AS n_exposures, any_value(covered_days) AS covered_days
FROM eras JOIN covered USING (person_id, drug_concept_id, era) GROUP BY person_id, drug_concept_id, era"""


def cohort_build_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the labelled cohort from positive tests and outcome codes."""
    t = Tables(spark, data_dir)
    return Workspace.for_input(spark, "cohort", data_dir).table("cohort", lambda: E.build_cohort(
        t["person"], t["measurement"], t["condition_occurrence"], t["concept_set_members"]))


def raw_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faulty records per event table; write the records with their faults, faulty ones in a partition of their own."""
    t, ws = Tables(spark, data_dir), Workspace.for_input(spark, "audit", data_dir)
    t.require(*R.EVENT_TABLES, "person", "concept")
    counts = []
    for name in R.EVENT_TABLES:
        audited = ws.table(name, lambda: R.find_faults(t[name], name, t["person"], t["concept"]), partition_by=["faulty"])
        counts.append(R.count_faults(audited, name, t[name]))
    return reduce(DataFrame.unionByName, counts)


def outcomes_only_in_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort persons whose notes affirm a post-infection condition that no coded record has."""
    t = Tables(spark, data_dir)
    return R.outcomes_only_in_notes(*(t[n] for n in ("cohort", "note", "note_nlp", "condition_occurrence", "concept_set_members", "concept")))


def new_conditions_after_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions that persons first have after infection, against those they first had before it."""
    t = Tables(spark, data_dir)
    return R.new_conditions(*(t[n] for n in ("condition_occurrence", "cohort", "concept_set_members", "concept")))


def medication_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's continuous periods of use of each drug."""
    return R.medication_eras(Tables(spark, data_dir)["drug_exposure"])


def outcome_incidence_by_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the share of persons with the outcome grows over time, by vaccine doses before infection."""
    p = CohortPipeline(spark, data_dir)
    return R.outcome_incidence(p["cohort"], p["observation_period"], p.doses_spaced)

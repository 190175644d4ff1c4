"""Jobs for the event log: merge, alignment, lab log, feature tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import events as V
from cohortlab.plans.prepare import PreparedTables

#: The merged, de-duplicated, vocabulary-named event log.
EVENTS_MERGE_SQL = "WITH " + Q.EVENTS + " SELECT * FROM events"
#: The event log with index date and days from it.
EVENTS_ALIGN_SQL = "WITH " + Q.ALIGNED + " SELECT * FROM aligned"
#: One row per measurement record, aligned to the index date.
LABS_ALIGN_SQL = "WITH " + Q.LABS + " SELECT * FROM labs"
#: Distinct person-concept-day events tagged with every mapped feature.
EVENTS_TAG_FEATURES_SQL = "WITH " + Q.TAGGED + " SELECT * FROM tagged"
#: Tagged events more than a week before the index date.
HISTORY_BEFORE_CUTOFF_SQL = ("WITH " + Q.TAGGED + " SELECT person_id, concept_id, date, covid_days, feature_id "
                             "FROM tagged WHERE covid_days < -7")


def events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge five source tables into one de-duplicated event log named from the vocabulary."""
    return CohortPipeline(spark, data_dir).events


def events_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the index date and days-from-index to every event."""
    return CohortPipeline(spark, data_dir).aligned


def labs_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every measurement record to its person's index date."""
    return CohortPipeline(spark, data_dir).labs


def events_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each distinct person-concept-day event with every feature of its concept."""
    return PreparedTables(spark, data_dir).tagged_events


def history_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged events dated more than seven days before the index date."""
    tagged = PreparedTables(spark, data_dir).tagged_events
    return V.before_cutoff(tagged).select("person_id", "concept_id", "date", "covid_days", "feature_id")


def events_merge_with_notes(spark: SparkSession, data_dir: str, note: DataFrame, note_nlp: DataFrame) -> DataFrame:
    """The event log with note-extracted concepts merged in as dated events."""
    p = CohortPipeline(spark, data_dir)
    return V.merge_events(p["concept"], p.tables, extra=[V.events_from_notes(note, note_nlp)])


def note_events_log(note: DataFrame, note_nlp: DataFrame, concept: DataFrame) -> DataFrame:
    """Note-extracted concepts as named, de-duplicated events."""
    return V.name_events(V.events_from_notes(note, note_nlp).distinct(), concept).where(
        F.col("person_id").isNotNull())


def events_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events for the concepts that clinical notes affirm, named from the vocabulary."""
    tables = CohortPipeline(spark, data_dir)
    return V.name_events(V.events_from_notes(tables["note"], tables["note_nlp"]).distinct(), tables["concept"])

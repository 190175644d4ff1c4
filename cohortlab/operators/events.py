"""The event log: merge source tables, align to the index date, tag features.

Each source table has its own column names; a per-source spec maps them onto
``(person_id, concept_id, date, duration, value)``.  The union is
de-duplicated on those five values, then named from the vocabulary.  The
log is aligned to each person's index date as ``covid_days`` (event date
minus index date), and tagged with every feature its concept maps to.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.joins import broadcast_if_small

EVENT_KEY = ["person_id", "concept_id", "date", "duration", "value"]
EVENT_COLUMNS = ["person_id", "concept_id", "concept_name", "domain_id", "date", "duration", "value"]
ALIGNED_COLUMNS = EVENT_COLUMNS + ["covid_index", "covid_days"]


@dataclass(frozen=True)
class EventSource:
    """How one source table maps onto the event log."""
    table: str
    concept: str
    start: str
    end: str | None = None
    value: str | None = None

    def project(self, df: DataFrame) -> DataFrame:
        start = F.col(self.start).cast("date")
        duration = (F.datediff(F.col(self.end).cast("date"), start) if self.end
                    else F.lit(None).cast("int"))
        value = F.col(self.value).cast("double") if self.value else F.lit(None).cast("double")
        return df.select(F.col("person_id"), F.col(self.concept).cast("bigint").alias("concept_id"),
                         start.alias("date"), duration.alias("duration"), value.alias("value"))


#: Sources of the event log: conditions, drugs, observations, procedures, visits.
DEFAULT_EVENT_SOURCES = (
    EventSource("condition_occurrence", "condition_concept_id", "condition_start_date", end="condition_end_date"),
    EventSource("drug_exposure", "drug_concept_id", "drug_exposure_start_date", end="drug_exposure_end_date",
                value="quantity"),
    EventSource("observation", "observation_concept_id", "observation_date", value="value_as_number"),
    EventSource("procedure_occurrence", "procedure_concept_id", "procedure_date", value="quantity"),
    EventSource("visit_occurrence", "visit_concept_id", "visit_start_date", end="visit_end_date"),
)

#: Optional device source, for extracts that carry a device table.
DEVICE_SOURCE = EventSource("device_exposure", "device_concept_id", "device_exposure_start_date",
                            end="device_exposure_end_date", value="quantity")


def project_sources(tables: dict[str, DataFrame], sources=DEFAULT_EVENT_SOURCES) -> DataFrame:
    """Union of the sources projected onto the five event-log columns."""
    return reduce(DataFrame.unionByName, [s.project(tables[s.table]) for s in sources])


def name_events(events: DataFrame, concept: DataFrame) -> DataFrame:
    """Attach ``concept_name`` and ``domain_id`` from the vocabulary (null when unknown)."""
    vocab = broadcast_if_small(concept.select(F.col("concept_id").cast("bigint").alias("concept_id"),
                                              "concept_name", "domain_id"))
    return events.join(vocab, "concept_id", "left").select(*EVENT_COLUMNS)


def merge_events(concept: DataFrame, tables: dict[str, DataFrame], sources=DEFAULT_EVENT_SOURCES,
                 extra: list[DataFrame] | None = None) -> DataFrame:
    """One de-duplicated, vocabulary-named event log from several sources.

    Repeated source rows, and the same five values from two sources, give one
    row; nulls compare equal.  Names come from the vocabulary, never from the
    source tables.  ``extra`` adds already-projected events (such as note
    concepts) before de-duplication.
    """
    log = project_sources(tables, sources)
    for more in extra or []:
        log = log.unionByName(more.select(*EVENT_KEY))
    return name_events(log.distinct(), concept)


def events_from_notes(note: DataFrame, note_nlp: DataFrame) -> DataFrame:
    """Concepts extracted from notes as events dated by their note.

    Each extracted concept (``note_nlp``) is joined to its note on ``note_id``
    and takes the note's person and date; duration and value are null. Terms
    that the note denies (``term_exists`` is false) are no events.
    """
    notes = note.select("note_id", "person_id", F.col("note_date").cast("date").alias("date")).distinct()
    nlp = note_nlp.where(F.coalesce("term_exists", F.lit(True))).select("note_id", F.col("note_nlp_concept_id").cast("bigint").alias("concept_id"))
    return (nlp.join(notes, "note_id", "inner")
            .select("person_id", "concept_id", "date", F.lit(None).cast("int").alias("duration"),
                    F.lit(None).cast("double").alias("value")))


def index_dates(cohort: DataFrame) -> DataFrame:
    """``(person_id, covid_index)`` of the whole cohort, both splits."""
    return cohort.select("person_id", "covid_index")


def align_events(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add the index date and ``covid_days`` to each event row.

    Persons outside the cohort keep their rows with nulls; no row is added or
    removed.  The join is on ``person_id``; adaptive execution splits a person
    with an outsized share of rows across tasks.
    """
    return (events.join(index_dates(cohort), "person_id", "left")
            .withColumn("covid_days", F.datediff("date", "covid_index"))
            .select(*ALIGNED_COLUMNS))


LAB_COLUMNS = ["measurement_id", "person_id", "measurement_date", "covid_days", "measurement_concept_id",
               "value_as_concept_id", "value_as_number", "covid_index"]


def align_labs(measurement: DataFrame, cohort: DataFrame) -> DataFrame:
    """The lab log: one row per measurement record, aligned to the index date.

    Rows sharing a ``measurement_id`` are copies of one record, so of one person, and count once.  Nothing moves if
    ``measurement`` is dealt out by person.  Values, sentinels included, are copied as they are.
    """
    labs = (measurement.select("measurement_id", "person_id", "measurement_date", "measurement_concept_id",
                               "value_as_concept_id", "value_as_number")
            .dropDuplicates(["person_id", "measurement_id"]))
    return (labs.join(index_dates(cohort), "person_id", "left")
            .withColumn("covid_days", F.datediff("measurement_date", "covid_index"))
            .select(*LAB_COLUMNS))


def cohort_lab_tests(measurement: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every ``measurement_concept_id`` with a dated result of a cohort person.

    Copies of a record name no other test, so the lab log is not needed; each person's tests are reduced before they move.
    """
    dated = measurement.where(F.col("measurement_date").isNotNull() & F.col("measurement_concept_id").isNotNull())
    indexed = index_dates(cohort).where(F.col("covid_index").isNotNull())
    return (dated.select("person_id", "measurement_concept_id").distinct().join(indexed, "person_id", "left_semi")
            .select("measurement_concept_id").distinct())


def cohort_lab_days(measurement: DataFrame, cohort: DataFrame) -> DataFrame:
    """The distinct days with a result of a named test, ``person_id, date, covid_days``, of persons with an index date.

    Copies of a record add no day, so the lab log is not needed.
    """
    dated = measurement.where(F.col("measurement_date").isNotNull() & F.col("measurement_concept_id").isNotNull())
    indexed = index_dates(cohort).where(F.col("covid_index").isNotNull())
    return (dated.select("person_id", F.col("measurement_date").alias("date")).distinct().join(indexed, "person_id")
            .select("person_id", "date", F.datediff("date", "covid_index").alias("covid_days")))


TAGGED_COLUMNS = ["person_id", "concept_id", "date", "covid_days", "covid_index", "concept_name", "domain_id",
                  "feature_id", "feature_name", "feature_source", "mutual_information", "cmi"]


def tag_event_features(aligned: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Distinct person-concept-day events, one row per mapped feature.

    ``feature_map`` has ``concept_id, concept_name, domain_id, feature_id,
    feature_name, feature_source, mutual_information, cmi``.  A concept absent
    from the map keeps one row with null names, feature and scores.  The map
    is bounded by the vocabulary, so it is broadcast after a size check.
    """
    days = aligned.select("person_id", "concept_id", "date", "covid_days", "covid_index").distinct()
    fmap = broadcast_if_small(feature_map.select("concept_id", "concept_name", "domain_id", "feature_id",
                                                 "feature_name", "feature_source", "mutual_information", "cmi"))
    return days.join(fmap, "concept_id", "left").select(*TAGGED_COLUMNS)


def before_cutoff(df: DataFrame, cutoff_day: int = -7) -> DataFrame:
    """Rows dated strictly before ``cutoff_day`` relative to the index date."""
    return df.where(F.col("covid_days") < cutoff_day)


def within_days(days: Column, low: int | None = None, high: int | None = None) -> Column:
    """``low <= days <= high`` with open ends when a bound is None."""
    cond = days.isNotNull()
    if low is not None:
        cond = cond & (days >= low)
    if high is not None:
        cond = cond & (days <= high)
    return cond

"""Index dates, infection evidence and episodes.

Evidence is positive tests (a test code of one set with a result code of
another) and diagnosis events.  A person's dated evidence is split into
episodes: a gap of more than ``reinfection_gap`` days opens a new one.
Windows are partitioned by person and only ever see evidence rows, which are
few per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import months_to_as_of
from cohortlab.functions.joins import broadcast_if_small
from cohortlab.operators import concepts as C

REINFECTION_GAP = 92
MIN_EPISODE_LENGTH = 7


def positive_tests(measurement: DataFrame, concept_set_members: DataFrame, test_set: str = C.TEST_SET,
                   result_set: str = C.POSITIVE_RESULT_SET) -> DataFrame:
    """Measurement rows whose test and result codes are in the two sets (two semi joins)."""
    tests = C.set_concepts(concept_set_members, [test_set]).withColumnRenamed("concept_id", "measurement_concept_id")
    results = C.set_concepts(concept_set_members, [result_set]).withColumnRenamed("concept_id", "value_as_concept_id")
    return (measurement.join(F.broadcast(tests), "measurement_concept_id", "left_semi")
            .join(F.broadcast(results), "value_as_concept_id", "left_semi"))


def index_from_measurement(measurement: DataFrame, concept_set_members: DataFrame) -> DataFrame:
    """First dated positive test per person and the number of positive days."""
    tests = positive_tests(measurement, concept_set_members).where(F.col("measurement_date").isNotNull())
    return (tests.groupBy("person_id")
            .agg(F.min("measurement_date").alias("covid_index"),
                 F.count_distinct("measurement_date").alias("n_positive_days")))


def build_cohort(person: DataFrame, measurement: DataFrame, condition_occurrence: DataFrame, concept_set_members: DataFrame,
                 weeks: int = 4) -> DataFrame:
    """The labelled cohort: persons with a positive test, its first date, and the days from there to the outcome codes.

    A person may have outcome codes both within ``weeks`` weeks of the index date, or before it, and after them.
    """
    known = lambda c: F.col(c) != F.lit("1900-01-01").cast("date")
    tests = positive_tests(measurement, concept_set_members).where(known("measurement_date"))
    index = tests.groupBy("person_id").agg(F.min("measurement_date").alias("covid_index"))
    codes = C.set_concepts(concept_set_members, [C.POST_INFECTION_SET]).withColumnRenamed("concept_id", "condition_concept_id")
    outcomes = (condition_occurrence.join(codes, "condition_concept_id", "left_semi").where(known("condition_start_date"))
                .groupBy("person_id").agg(F.min("condition_start_date").alias("_first"), F.max("condition_start_date").alias("_last")))
    first, last = F.datediff("_first", "covid_index"), F.datediff("_last", "covid_index")
    flag = lambda c: F.coalesce(c.cast("int"), F.lit(0))
    return (index.join(person.select("person_id"), "person_id", "left_semi").join(outcomes, "person_id", "left")
            .select("person_id", "covid_index", flag(last > 7 * weeks).alias("pasc_code_after_four_weeks"),
                    flag(first <= 7 * weeks).alias("pasc_code_prior_four_weeks"), first.alias("time_to_pasc")))


def index_from_diagnosis(events: DataFrame, concept_set_members: DataFrame,
                         definitions: dict[str, str] | None = None) -> DataFrame:
    """Earliest dated diagnosis per person and definition (``narrow`` / ``broad``)."""
    definitions = definitions or {"narrow": C.DIAGNOSIS_NARROW_SET, "broad": C.DIAGNOSIS_BROAD_SET}
    codes = None
    for name, set_name in definitions.items():
        part = C.set_concepts(concept_set_members, [set_name]).withColumn("definition", F.lit(name))
        codes = part if codes is None else codes.unionByName(part)
    return (events.where(F.col("date").isNotNull()).select("person_id", "concept_id", "date")
            .join(F.broadcast(codes), "concept_id", "inner")
            .groupBy("person_id", "definition").agg(F.min("date").alias("covid_index")))


EVIDENCE_COLUMNS = ["person_id", "date", "covid_test_positive", "covid_concept_positive", "concept_id",
                    "concept_name"]


def index_evidence(measurement: DataFrame, events: DataFrame, concept: DataFrame,
                   concept_set_members: DataFrame, diagnosis_set: str = C.DIAGNOSIS_BROAD_SET) -> DataFrame:
    """One timeline of test and diagnosis evidence with two flags (1 or null).

    Undated rows are kept here; episode assignment ignores them.
    """
    one, none = F.lit(1), F.lit(None).cast("int")
    tests = (positive_tests(measurement, concept_set_members)
             .select("person_id", F.col("measurement_date").alias("date"),
                     one.alias("covid_test_positive"), none.alias("covid_concept_positive"),
                     F.col("measurement_concept_id").alias("concept_id")))
    codes = C.set_concepts(concept_set_members, [diagnosis_set])
    diagnoses = (events.join(F.broadcast(codes), "concept_id", "left_semi")
                 .select("person_id", "date", none.alias("covid_test_positive"), one.alias("covid_concept_positive"),
                         "concept_id"))
    vocab = broadcast_if_small(concept.select("concept_id", "concept_name"))
    return (tests.unionByName(diagnoses).distinct()
            .join(vocab, "concept_id", "left").select(*EVIDENCE_COLUMNS))


def assign_episodes(evidence: DataFrame, cohort: DataFrame, gap: int = REINFECTION_GAP,
                    min_length: int = MIN_EPISODE_LENGTH) -> DataFrame:
    """Sessionise each cohort person's dated evidence into episodes.

    A date opens an episode when it is the person's first or more than ``gap``
    days after the previous date.  ``episode_days`` is ``min_length`` plus days
    since the episode began; ``episode_length`` is ``min_length`` plus the
    episode's span.  A person without dated evidence gets one row with a null
    date and one episode of ``min_length`` days.
    """
    persons = cohort.select("person_id")
    days = (evidence.where(F.col("date").isNotNull()).select("person_id", "date").distinct()
            .join(persons, "person_id", "left_semi"))
    by_date = Window.partitionBy("person_id").orderBy("date")
    opened = (F.lag("date").over(by_date).isNull()
              | (F.datediff("date", F.lag("date").over(by_date)) > gap)).cast("int")
    numbered = days.withColumn("_open", opened).withColumn(
        "covid_episode", F.sum("_open").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    episode = Window.partitionBy("person_id", "covid_episode")
    dated = numbered.select(
        "person_id", "date", "covid_episode",
        (F.datediff("date", F.min("date").over(episode)) + min_length).cast("int").alias("episode_days"),
        (F.datediff(F.max("date").over(episode), F.min("date").over(episode)) + min_length).cast("int")
        .alias("episode_length"))
    undated = (persons.join(days.select("person_id"), "person_id", "left_anti")
               .select("person_id", F.lit(None).cast("date").alias("date"), F.lit(1).alias("covid_episode"),
                       F.lit(min_length).alias("episode_days"), F.lit(min_length).alias("episode_length")))
    return dated.unionByName(undated)


SUMMARY_COLUMNS = ["person_id", "time_to_pasc", "covid_index", "num_covid_episodes", "total_episode_length",
                   "max_episode_length", "months_from_covid_index", "months_from_first_covid",
                   "covid_1_first", "covid_1_last"]


def summarise_episodes(episodes: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort person: episode count, total and longest length, episode 1 dates, months to as-of."""
    per_episode = (episodes.groupBy("person_id", "covid_episode")
                   .agg(F.max("episode_length").alias("episode_length"),
                        F.min("date").alias("first"), F.max("date").alias("last")))
    per_person = per_episode.groupBy("person_id").agg(
        F.max("covid_episode").cast("int").alias("num_covid_episodes"),
        F.sum("episode_length").cast("bigint").alias("total_episode_length"),
        F.max("episode_length").cast("int").alias("max_episode_length"),
        F.min(F.when(F.col("covid_episode") == 1, F.col("first"))).alias("covid_1_first"),
        F.max(F.when(F.col("covid_episode") == 1, F.col("last"))).alias("covid_1_last"))
    return (cohort.select("person_id", "time_to_pasc", "covid_index")
            .join(per_person, "person_id", "left")
            .withColumn("months_from_covid_index", months_to_as_of("covid_index"))
            .withColumn("months_from_first_covid", months_to_as_of("covid_1_first"))
            .select(*SUMMARY_COLUMNS))

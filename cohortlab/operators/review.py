"""Reviews of an extract: faulty records, outcomes that only notes hold, new conditions, drug eras, incidence.

Aggregations by person or record come before joins on a person, so a person with an outsized history is reduced in many
tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import AS_OF_DATE
from cohortlab.functions.joins import broadcast_if_small
from cohortlab.operators import concepts as C

PLACEHOLDER_DATE = "1900-01-01"
#: Per event table its record id, own concept, date, and end date if it has one.
EVENT_TABLES = {
    "condition_occurrence": ("condition_occurrence_id", "condition_concept_id", "condition_start_date", "condition_end_date"),
    "drug_exposure": ("drug_exposure_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"),
    "procedure_occurrence": ("procedure_occurrence_id", "procedure_concept_id", "procedure_date", None),
    "observation": ("observation_id", "observation_concept_id", "observation_date", None),
    "measurement": ("measurement_id", "measurement_concept_id", "measurement_date", None),
    "visit_occurrence": ("visit_occurrence_id", "visit_concept_id", "visit_start_date", "visit_end_date"),
}
FAULTS = ("no_person", "no_concept", "no_date", "future", "end_before_start")


def known_date(column: str) -> Column:
    """The date, or null where it is the placeholder for an unknown one."""
    return F.when(F.col(column) != F.lit(PLACEHOLDER_DATE).cast("date"), F.col(column))


def find_faults(records: DataFrame, table: str, person: DataFrame, concept: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Each record of an event table once, with the array ``faults``, empty if there is none, and the flag ``faulty``."""
    key, concept_id, start, end = EVENT_TABLES[table]
    persons = person.select("person_id", F.lit(True).alias("_person")).distinct()
    concepts = broadcast_if_small(concept.select(F.col("concept_id").alias(concept_id), F.lit(True).alias("_concept")).distinct())
    found = {
        "no_person": F.col("_person").isNull(),
        "no_concept": F.col("_concept").isNull(),
        "no_date": known_date(start).isNull(),
        "future": F.col(start) > F.lit(as_of).cast("date"),
        "end_before_start": F.col(end) < F.col(start) if end else F.lit(False),
    }
    faults = F.array_compact(F.array(*[F.when(found[name], name) for name in FAULTS]))
    return (records.dropDuplicates([key]).join(persons, "person_id", "left").join(concepts, concept_id, "left")
            .select(*records.columns, faults.alias("faults")).withColumn("faulty", F.size("faults") > 0))


def count_faults(audited: DataFrame, table: str, rows: DataFrame) -> DataFrame:
    """One row with the number of rows, of records, and of records with each fault and with any."""
    counts = audited.agg(F.count("*").alias("n_records"), *[F.count_if(F.array_contains("faults", name)).alias(f"n_{name}") for name in FAULTS],
                         F.count_if("faulty").alias("n_faulty"))
    both = counts.unionByName(rows.agg(F.count("*").alias("n_rows")), allowMissingColumns=True)
    return both.agg(F.lit(table).alias("table_name"), *[F.max(c).alias(c) for c in ("n_rows", "n_records", *[f"n_{name}" for name in FAULTS], "n_faulty")])


def outcomes_only_in_notes(cohort: DataFrame, note: DataFrame, note_nlp: DataFrame, condition_occurrence: DataFrame,
                           concept_set_members: DataFrame, concept: DataFrame) -> DataFrame:
    """Post-infection conditions that notes affirm for a cohort person, and that none of the person's records has."""
    outcomes = broadcast_if_small(C.set_concepts(concept_set_members, [C.POST_INFECTION_SET]))
    named = note_nlp.where("term_exists").select("note_id", F.col("note_nlp_concept_id").alias("concept_id")).join(outcomes, "concept_id", "left_semi").distinct()
    notes = note.select("note_id", "person_id", known_date("note_date").alias("note_date")).distinct()
    mentions = named.join(notes, "note_id").groupBy("person_id", "concept_id").agg(
        F.count_distinct("note_id").alias("n_notes"), F.min("note_date").alias("first_date"))
    coded = condition_occurrence.select("person_id", F.col("condition_concept_id").alias("concept_id")).join(outcomes, "concept_id", "left_semi").distinct()
    others = coded.select("person_id").distinct().withColumn("other_coded", F.lit(True))
    return (mentions.join(coded, ["person_id", "concept_id"], "left_anti")
            .join(cohort.select("person_id", "covid_index"), "person_id")
            .join(others, "person_id", "left")
            .join(broadcast_if_small(concept.select("concept_id", "concept_name")), "concept_id", "left")
            .select("person_id", "concept_id", "concept_name", "n_notes", "first_date", F.datediff("first_date", "covid_index").alias("covid_days"),
                    F.coalesce("other_coded", F.lit(False)).alias("other_coded")))


def new_conditions(condition_occurrence: DataFrame, cohort: DataFrame, concept_set_members: DataFrame, concept: DataFrame,
                   first: int = 29, last: int = 183) -> DataFrame:
    """Per condition, the persons who first had it ``first`` to ``last`` days before and after their index date."""
    begun = (condition_occurrence.where(F.col("condition_concept_id").isNotNull())
             .groupBy("person_id", F.col("condition_concept_id").alias("concept_id")).agg(F.min(known_date("condition_start_date")).alias("_first")))
    days = F.datediff("_first", "covid_index")
    counts = begun.join(cohort.select("person_id", "covid_index"), "person_id").groupBy("concept_id").agg(
        F.count_if(days.between(-last, -first)).alias("n_before"), F.count_if(days.between(first, last)).alias("n_after"))
    outcomes = C.set_concepts(concept_set_members, [C.POST_INFECTION_SET]).withColumn("in_outcome_set", F.lit(True))
    return (counts.where("n_before > 0 or n_after > 0")
            .join(concept.select("concept_id", "concept_name"), "concept_id", "left").join(outcomes, "concept_id", "left")
            .select("concept_id", "concept_name", "n_before", "n_after", F.try_divide("n_after", "n_before").alias("ratio"),
                    F.coalesce("in_outcome_set", F.lit(False)).alias("in_outcome_set")))


def medication_eras(drug_exposure: DataFrame, gap: int = 30) -> DataFrame:
    """Continuous periods of a person's use of a drug; a new one begins more than ``gap`` days after the latest end."""
    start = F.col("start")
    supplied = F.date_add("drug_exposure_start_date", F.col("days_supply") - 1)
    used = (drug_exposure.where(F.col("drug_concept_id").isNotNull() & known_date("drug_exposure_start_date").isNotNull())
            .select("drug_exposure_id", "person_id", "drug_concept_id", F.col("drug_exposure_start_date").alias("start"),
                    F.greatest("drug_exposure_start_date", F.coalesce("drug_exposure_end_date", supplied)).alias("end")).distinct())
    order = Window.partitionBy("person_id", "drug_concept_id").orderBy("start", "end", "drug_exposure_id")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = (used.withColumn("_before", before)
              .withColumn("_opens", (F.col("_before").isNull() | (F.datediff(start, "_before") > gap)).cast("int"))
              .withColumn("_era", F.sum("_opens").over(order))
              .withColumn("_own", F.datediff("end", F.greatest("_before", F.date_sub(start, 1)))))
    return marked.groupBy("person_id", "drug_concept_id", "_era").agg(
        F.min("start").alias("era_start"), F.max("end").alias("era_end"), F.count("*").alias("n_exposures"),
        F.sum(F.greatest("_own", F.lit(0))).alias("covered_days")).drop("_era")


def outcome_incidence(cohort: DataFrame, observation_period: DataFrame, doses: DataFrame, most_doses: int = 3, as_of: str = AS_OF_DATE) -> DataFrame:
    """Kaplan-Meier share of training persons with the outcome by day, for each number of doses before the index date."""
    persons = cohort.where(F.col("split") == "train").select("person_id", "covid_index", "time_to_pasc")
    ends = observation_period.groupBy("person_id").agg(F.max("observation_period_end_date").alias("_end"))
    counts = (doses.join(persons.select("person_id", "covid_index"), "person_id").where(F.col("vax_date") < F.col("covid_index"))
              .groupBy("person_id").agg(F.count("*").alias("_doses")))
    followed = (persons.join(ends, "person_id", "left").join(counts, "person_id", "left")
                .select(F.least(F.coalesce("_doses", F.lit(0)), F.lit(most_doses)).cast("int").alias("doses_before"), F.col("time_to_pasc").isNotNull().alias("_event"),
                        F.coalesce("time_to_pasc", F.datediff(F.coalesce("_end", F.lit(as_of).cast("date")), "covid_index")).cast("int").alias("day"))
                .where("day > 0"))
    days = followed.groupBy("doses_before", "day").agg(F.count("*").alias("_n"), F.count_if("_event").alias("n_events"))
    group = Window.partitionBy("doses_before")  # One row per day of follow-up.
    return (days.withColumn("n_at_risk", F.sum("_n").over(group.orderBy(F.desc("day")))).where("n_events > 0")
            .withColumn("incidence", 1 - F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(group.orderBy("day")))
            .select("doses_before", "day", "n_at_risk", "n_events", "incidence"))

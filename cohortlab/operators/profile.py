"""Per-person summaries: demographics, visits, observation periods, completeness.

Every summary is one aggregation keyed by ``person_id`` followed by a left
join onto the cohort, so the profile assembly is a chain of joins sharing one
hash partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.dates import months_to_as_of
from cohortlab.functions.joins import left_join_all

DEMOGRAPHIC_COLUMNS = ["year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"]
#: Sites given indicator columns by default.
DEFAULT_SITES = (101, 114, 127, 140, 153, 166, 179, 192, 205, 218)


def demographics(person: DataFrame) -> DataFrame:
    """Birth year and coded gender, race, ethnicity; unknowns become 0."""
    return person.select("person_id", *[F.coalesce(F.col(c), F.lit(0).cast(person.schema[c].dataType)).alias(c)
                                        for c in DEMOGRAPHIC_COLUMNS])


def site_onehot(person: DataFrame, sites=DEFAULT_SITES) -> DataFrame:
    """One indicator column ``d<site>`` per listed site; no shuffle."""
    return person.select("person_id", *[F.when(F.col("data_partner_id") == s, 1).otherwise(0).alias(f"d{s}")
                                        for s in sites])


def location_zip(person: DataFrame, location: DataFrame) -> DataFrame:
    """Integer postal code per person from a de-duplicated location table, 0 when unknown.

    A location id listed more than once keeps its smallest valid code; a code
    whose whole text is not an integer counts as unknown.
    """
    codes = (location.select("location_id", F.trim("zip").try_cast("int").alias("zip_id"))
             .groupBy("location_id").agg(F.min("zip_id").alias("zip_id")))
    return (person.select("person_id", "location_id").join(codes, "location_id", "left")
            .select("person_id", F.coalesce("zip_id", F.lit(0)).alias("zip_id")))


VISIT_COLUMNS = ["person_id", "num_visits", "max_visit_length", "total_visit_length",
                 "covid_index_to_last_visit_end", "months_from_last_visit", "months_from_first_visit"]


def visit_summary(visit_occurrence: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort person: visit count, longest and total length, last end, months since visits.

    Visit dates are used (not macrovisit dates); repeated rows count once by
    ``visit_occurrence_id``.  A person without visits has ``num_visits`` 0.
    """
    visits = (visit_occurrence.select("visit_occurrence_id", "person_id", "visit_start_date", "visit_end_date")
              .dropDuplicates(["visit_occurrence_id"])
              .withColumn("_length", F.datediff("visit_end_date", "visit_start_date")))
    per_person = visits.groupBy("person_id").agg(
        F.count_distinct("visit_occurrence_id").alias("num_visits"),
        F.max("_length").cast("int").alias("max_visit_length"),
        F.sum("_length").cast("bigint").alias("total_visit_length"),
        F.max("visit_end_date").alias("_last_end"),
        F.max("visit_start_date").alias("_last_start"),
        F.min("visit_start_date").alias("_first_start"))
    return (cohort.select("person_id", "covid_index").join(per_person, "person_id", "left")
            .select("person_id", F.coalesce("num_visits", F.lit(0)).cast("bigint").alias("num_visits"),
                    "max_visit_length", "total_visit_length",
                    F.datediff("_last_end", "covid_index").alias("covid_index_to_last_visit_end"),
                    months_to_as_of("_last_start").alias("months_from_last_visit"),
                    months_to_as_of("_first_start").alias("months_from_first_visit")))


def observation_period_summary(observation_period: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort person: latest observation end, in months before as-of and days after index."""
    ends = observation_period.groupBy("person_id").agg(F.max("observation_period_end_date").alias("_end"))
    return (cohort.select("person_id", "covid_index").join(ends, "person_id", "left")
            .select("person_id", months_to_as_of("_end").alias("months_from_observation_end"),
                    F.datediff("_end", "covid_index").alias("covid_index_to_observation_end")))


PROFILE_FEATURES = ["year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id",
                    "vaccine_txn", "vax_time_to_covid", "num_covid_episodes", "total_episode_length",
                    "max_episode_length", "months_from_covid_index", "months_from_first_covid",
                    "months_from_observation_end", "covid_index_to_observation_end",
                    "covid_index_to_last_visit_end", "months_from_last_visit", "months_from_first_visit",
                    "num_visits", "max_visit_length", "total_visit_length"]


def label(time_to_pasc: Column) -> Column:
    """The outcome label: 1 when days to outcome is known, else 0."""
    return F.when(time_to_pasc.isNotNull(), 1).otherwise(0)


def person_profile(cohort: DataFrame, demographics_df: DataFrame, doses_df: DataFrame, episodes_df: DataFrame,
                   observation_df: DataFrame, visits_df: DataFrame, extra: list[DataFrame] | None = None) -> DataFrame:
    """One zero-filled row per cohort person with label and profile features.

    ``pasc`` is the label for training persons and null for hold-out persons;
    ``time_to_pasc`` and ``pasc`` are never filled.  ``extra`` person-keyed
    frames (such as site indicators) are joined after the standard ones.
    """
    spine = cohort.select("person_id", "time_to_pasc",
                          F.when(F.col("split") == "train", label(F.col("time_to_pasc"))).alias("pasc"))
    parts = [demographics_df.select("person_id", *DEMOGRAPHIC_COLUMNS),
             doses_df.select("person_id", "vaccine_txn", "vax_time_to_covid"),
             episodes_df.select("person_id", "num_covid_episodes", "total_episode_length", "max_episode_length",
                                "months_from_covid_index", "months_from_first_covid"),
             observation_df.select("person_id", "months_from_observation_end", "covid_index_to_observation_end"),
             visits_df.select("person_id", "covid_index_to_last_visit_end", "months_from_last_visit",
                              "months_from_first_visit", "num_visits", "max_visit_length", "total_visit_length")]
    joined = left_join_all(spine, parts + list(extra or []), "person_id")
    features = [c for c in joined.columns if c not in ("person_id", "time_to_pasc", "pasc")]
    return joined.fillna(0, subset=features)


#: Completeness per domain: (tau, weight).  Weights add up to 0.975 on purpose.
COMPLETENESS_DOMAINS = (
    ("condition", "Condition", 80, "0.3"),
    ("measurement", "Measurement", 10, "0.2"),
    ("visit", "Visit", 20, "0.15"),
    ("drug", "Drug", 10, "0.125"),
    ("procedure", "Procedure", 10, "0.1"),
    ("observation", "Observation", 10, "0.1"),
)
COMPLETENESS_COLUMNS = (["person_id", "completeness_score"] + [f"{d[0]}_score" for d in COMPLETENESS_DOMAINS]
                        + ["n_condition", "n_measurement", "n_visit", "n_drug", "n_procedure", "n_observation"])


def completeness(aligned: DataFrame, labs: DataFrame, domains=COMPLETENESS_DOMAINS) -> DataFrame:
    """How complete each person's record is.

    Per domain ``round(1 - exp(-n / tau), 3)``; ``n`` is dated event rows of
    the domain, or distinct lab days for measurements.  The weighted sum is
    taken in decimals so rounding ties do not drift.  Persons come from either
    log (full outer join of the two per-person aggregates).
    """
    dated = F.col("date").isNotNull()
    event_counts = aligned.groupBy("person_id").agg(*[
        F.count_if(dated & (F.col("domain_id") == dom)).alias(f"n_{key}") for key, dom, _, _ in domains
        if key != "measurement"])
    lab_days = labs.groupBy("person_id").agg(F.count_distinct("measurement_date").alias("n_measurement"))
    counts = event_counts.join(lab_days, "person_id", "full").fillna(0)
    scores = {f"{key}_score": F.round(1 - F.exp(-F.col(f"n_{key}") / F.lit(float(tau))), 3)
              for key, _, tau, _ in domains}
    total = sum((F.col(f"{key}_score").cast("decimal(12,3)") * F.lit(Decimal(w)) for key, _, _, w in domains),
                F.lit(Decimal(0)))
    return (counts.withColumns(scores)
            .withColumn("completeness_score", F.round(total, 3).cast("double"))
            .select(*COMPLETENESS_COLUMNS))


def first_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first by ``order`` (explicit tie-breakers give a stable choice)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

"""Vaccine dose series: extraction, same-day resolution, minimum gap, summary.

Doses come from drug records of a vaccine product set and from procedure
codes of maker sets.  Per person, same-day records resolve to one maker, a
record fewer than ``min_gap`` days after the previous record is dropped, and
the first doses are summarised into one row.  Windows are per person over
dose rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.joins import broadcast_if_small
from cohortlab.operators import concepts as C

#: Doses before this day are ignored (the day itself too).
FIRST_DOSE_DAY = "2018-12-20"
#: Record types whose drug rows are not administered doses.
EXCLUDED_RECORD_TYPES = ("Patient self-reported drug", "Medication list entry", "Claim record", "Drug from order")
#: Maker sets, in the order that decides a concept in several sets.
MAKER_SETS = (("alpha", "Vaccine maker alpha"), ("beta", "Vaccine maker beta"),
              ("gamma", "Vaccine maker gamma"), ("delta", "Vaccine maker delta"))
MIN_GAP_DAYS = 5
MAX_DOSES = 4


def maker_lookup(concept_set_members: DataFrame, maker_sets=MAKER_SETS) -> DataFrame:
    """``(concept_id, vax_type)``: the first maker set (in order) containing the concept."""
    parts = None
    for rank, (maker, set_name) in enumerate(maker_sets):
        part = C.set_concepts(concept_set_members, [set_name]).select(
            "concept_id", F.lit(rank).alias("_rank"), F.lit(maker).alias("vax_type"))
        parts = part if parts is None else parts.unionByName(part)
    return (parts.groupBy("concept_id")
            .agg(F.min_by("vax_type", "_rank").alias("vax_type")))


def extract_doses(drug_exposure: DataFrame, procedure_occurrence: DataFrame, concept_set_members: DataFrame,
                  concept: DataFrame, product_set: str = C.VACCINE_PRODUCT_SET, maker_sets=MAKER_SETS,
                  excluded_types=EXCLUDED_RECORD_TYPES, first_day: str = FIRST_DOSE_DAY) -> DataFrame:
    """Distinct ``(person_id, vax_date, vax_type)`` from drug and procedure records."""
    makers = F.broadcast(maker_lookup(concept_set_members, maker_sets))
    products = F.broadcast(C.set_concepts(concept_set_members, [product_set]))
    record_types = broadcast_if_small(concept.select(F.col("concept_id").alias("drug_type_concept_id"),
                                                     F.col("concept_name").alias("_type_name")))

    def after(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) > F.lit(first_day).cast("date"))

    drugs = (drug_exposure.where(after("drug_exposure_start_date") & F.col("drug_type_concept_id").isNotNull())
             .join(products.withColumnRenamed("concept_id", "drug_concept_id"), "drug_concept_id", "left_semi")
             .join(record_types, "drug_type_concept_id", "left")
             .where(F.col("_type_name").isNull() | ~F.col("_type_name").isin(list(excluded_types)))
             .join(makers.withColumnRenamed("concept_id", "drug_concept_id"), "drug_concept_id", "left")
             .select("person_id", F.col("drug_exposure_start_date").alias("vax_date"), "vax_type"))
    procedures = (procedure_occurrence.where(after("procedure_date"))
                  .join(makers.withColumnRenamed("concept_id", "procedure_concept_id"), "procedure_concept_id",
                        "inner")
                  .select("person_id", F.col("procedure_date").alias("vax_date"), "vax_type"))
    return drugs.unionByName(procedures).distinct()


def resolve_same_day(doses: DataFrame) -> DataFrame:
    """One maker per person-day: the single non-null maker, otherwise null."""
    return (doses.groupBy("person_id", "vax_date")
            .agg(F.when(F.count_distinct("vax_type") == 1, F.min("vax_type")).alias("vax_type")))


def drop_close_doses(doses: DataFrame, min_gap: int | Column = MIN_GAP_DAYS) -> DataFrame:
    """Keep a record when it is the first or at least ``min_gap`` days after the previous record.

    The gap is measured from the previous record whether it was kept or not,
    so days 0, 4, 8 keep only day 0.  ``min_gap`` may be a column.
    """
    gap = min_gap if isinstance(min_gap, Column) else F.lit(min_gap)
    prev = F.lag("vax_date").over(Window.partitionBy("person_id").orderBy("vax_date"))
    return (doses.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | (F.datediff("vax_date", "_prev") >= gap))
            .drop("_prev"))


def _switch(a: str, b: str) -> Column:
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)), 1).otherwise(0)


def doses_before(doses: DataFrame, cohort: DataFrame, cutoff_day: int = -7) -> DataFrame:
    """Doses of cohort persons given strictly before ``cutoff_day`` relative to their index date."""
    index = cohort.select("person_id", "covid_index")
    return (doses.join(index, "person_id", "inner")
            .where(F.datediff("vax_date", "covid_index") < cutoff_day).select(*doses.columns))


def dose_series(doses: DataFrame, max_doses: int = MAX_DOSES) -> DataFrame:
    """Per person: dose dates and makers, count, gaps and maker switches.

    Persons with more than ``max_doses`` doses are dropped.  One conditional
    aggregation over the numbered doses builds the wide row.
    """
    numbered = doses.withColumn("_n", F.row_number().over(Window.partitionBy("person_id").orderBy("vax_date")))
    aggs = [F.count(F.lit(1)).alias("vaccine_txn")]
    for k in range(1, max_doses + 1):
        aggs.append(F.max(F.when(F.col("_n") == k, F.col("vax_date"))).alias(f"vax_date_{k}"))
        aggs.append(F.max(F.when(F.col("_n") == k, F.col("vax_type"))).alias(f"vax_type_{k}"))
    wide = numbered.groupBy("person_id").agg(*aggs).where(F.col("vaccine_txn") <= max_doses)
    cols = ["person_id"]
    for k in range(1, max_doses + 1):
        cols += [f"vax_date_{k}", f"vax_type_{k}"]
    gaps = [F.datediff(f"vax_date_{k + 1}", f"vax_date_{k}").alias(f"date_diff_{k}_{k + 1}")
            for k in range(1, max_doses)]
    switches = [_switch(f"vax_type_{k}", f"vax_type_{k + 1}").alias(f"switch_{k}_{k + 1}")
                for k in range(1, max_doses)]
    return wide.select(*cols, F.col("vaccine_txn").cast("bigint"), *gaps, *switches)


def doses_to_index(series: DataFrame, cohort: DataFrame, person: DataFrame, max_doses: int = MAX_DOSES) -> DataFrame:
    """Cohort persons (also in ``person``): dose count and days from last dose to index."""
    last = F.greatest(*[F.col(f"vax_date_{k}") for k in range(1, max_doses + 1)])
    summary = series.select("person_id", "vaccine_txn", last.alias("_last"))
    return (cohort.select("person_id", "covid_index").join(person.select("person_id"), "person_id", "left_semi")
            .join(summary, "person_id", "left")
            .select("person_id", "vaccine_txn", F.datediff("covid_index", "_last").alias("vax_time_to_covid")))

"""Outcome association: mutual information between concepts and the outcome.

For a population of persons and a concept held by ``a`` of them (``b``
positive), mutual information in bits is the sum over the 2x2 table of
``p(x,y) * log2(p(x,y) / (p(x) p(y)) + 1e-9)``.  Conditional scores repeat
this inside sub-cohorts of persons that hold every concept of a list
(relational division).  All sub-cohorts are scored in one keyed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.joins import dealt_by_person
from cohortlab.operators import concepts as C

EPSILON = 1e-9
MI_DECIMALS = 7
OUTCOME_OUTCOME_COLUMNS = ["person_id", "time_to_pasc", "concept_id", "concept_name", "domain_id", "covid_days",
                           "date", "covid_index"]


def events_with_outcome(aligned: DataFrame, cohort: DataFrame, split: str | None = "train") -> DataFrame:
    """Distinct events of cohort persons labelled with days to outcome.

    A person without events keeps one row with null event columns; events of
    persons outside the chosen split do not appear.
    """
    persons = cohort if split is None else cohort.where(F.col("split") == split)
    events = aligned.select("person_id", "concept_id", "concept_name", "domain_id", "covid_days", "date",
                            "covid_index").distinct()
    return (persons.select("person_id", "time_to_pasc").join(events, "person_id", "left")
            .select(*OUTCOME_OUTCOME_COLUMNS))


def positive(time_to_pasc: Column) -> Column:
    """Outcome for association: days to outcome greater than 0."""
    return F.coalesce(time_to_pasc > 0, F.lit(False))


def _cell(pxy: Column, px: Column, py: Column) -> Column:
    return F.when(pxy > 0, pxy * F.log2(pxy / (px * py) + EPSILON)).otherwise(F.lit(0.0))


def held_concepts(outcome_events: DataFrame) -> DataFrame:
    """Persons' concepts and days to outcome, dealt out by person in tasks of bounded size.

    What is counted per person, in whatever sub-cohorts, then moves no more.
    """
    rows = outcome_events.select("person_id", "time_to_pasc", "concept_id")
    return dealt_by_person(rows, rows.count())


def mutual_information(outcome_events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per concept (and population key ``by``): MI with the outcome and counts.

    Input rows carry ``person_id, time_to_pasc, concept_id`` plus the ``by``
    columns; rows with a null concept are ignored.  The population of a key is
    its persons with at least one concept.  Counts are aggregated in two
    levels (person-concept, then concept) so a hot concept is pre-combined
    map-side; population totals are one row per key and are broadcast.
    """
    keyed = bool(by)
    by = list(by) if keyed else ["_population"]
    rows = outcome_events.where(F.col("concept_id").isNotNull())
    if not keyed:
        rows = rows.withColumn("_population", F.lit(0))
    per_person = (rows.groupBy(*by, "concept_id", "person_id")
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.max(positive(F.col("time_to_pasc"))).alias("pos")))
    per_concept = (per_person.groupBy(*by, "concept_id")
                   .agg(F.sum("n_rows").alias("count_all"),
                        F.sum(F.when(F.col("pos"), F.col("n_rows")).otherwise(0)).alias("count_pos"),
                        F.count(F.lit(1)).alias("count_all_distinct_person"),
                        F.count_if(F.col("pos")).alias("count_pos_distinct_person")))
    totals = (rows.select(*by, "person_id", positive(F.col("time_to_pasc")).alias("pos"))
              .groupBy(*by, "person_id").agg(F.max("pos").alias("pos"))
              .groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("pos")).alias("_ny")))
    scored = per_concept.join(F.broadcast(totals), by, "inner")
    n = F.col("_n").cast("double")
    a = F.col("count_all_distinct_person").cast("double")
    b = F.col("count_pos_distinct_person").cast("double")
    ny = F.col("_ny").cast("double")
    px1, py1 = a / n, ny / n
    px0, py0 = 1 - px1, 1 - py1
    mi = (_cell(b / n, px1, py1) + _cell((a - b) / n, px1, py0)
          + _cell((ny - b) / n, px0, py1) + _cell((n - a - ny + b) / n, px0, py0))
    degenerate = (px1 == 0) | (px0 == 0) | (py1 == 0) | (py0 == 0)
    return scored.select(*(by if keyed else []), "concept_id",
                         F.when(degenerate, F.lit(None).cast("double")).otherwise(F.round(mi, MI_DECIMALS))
                         .alias("mutual_information"),
                         "count_all", "count_pos", "count_all_distinct_person", "count_pos_distinct_person")


def concept_names(outcome_events: DataFrame) -> DataFrame:
    """One ``(concept_id, concept_name, domain_id)`` per concept of the input."""
    return (outcome_events.where(F.col("concept_id").isNotNull())
            .groupBy("concept_id").agg(F.min("concept_name").alias("concept_name"),
                                       F.min("domain_id").alias("domain_id")))


def concept_mutual_information(outcome_events: DataFrame) -> DataFrame:
    """Mutual information of every concept with the outcome, with names and counts."""
    mi = mutual_information(held_concepts(outcome_events))
    return (mi.join(concept_names(outcome_events), "concept_id", "left")
            .select("concept_id", "concept_name", "domain_id", "mutual_information", "count_all", "count_pos",
                    "count_all_distinct_person", "count_pos_distinct_person"))


def persons_having_all(outcome_events: DataFrame, lists: DataFrame) -> DataFrame:
    """Relational division: persons holding every concept of each list.

    ``lists`` has ``(list_id, concept_id)``; the result has one
    ``(list_id, person_id)`` per person that holds all concepts of the list on
    any date.  The lists are small and broadcast; persons are never collected.
    """
    lists = lists.select("list_id", "concept_id").distinct()
    sizes = lists.groupBy("list_id").agg(F.count(F.lit(1)).alias("_k"))
    held = (outcome_events.select("person_id", "concept_id").where(F.col("concept_id").isNotNull()).distinct()
            .join(F.broadcast(lists), "concept_id", "inner")
            .groupBy("list_id", "person_id").agg(F.count(F.lit(1)).alias("_held")))
    return (held.join(F.broadcast(sizes), "list_id", "inner")
            .where(F.col("_held") == F.col("_k")).select("list_id", "person_id"))


def conditional_mutual_information(outcome_events: DataFrame, lists: DataFrame) -> DataFrame:
    """MI inside each list's sub-cohort, keyed by ``list_id``.

    Only the sub-cohort's rows count (the complement is ignored).  Listed
    concepts get a null score, since every sub-cohort person holds them.
    """
    held = held_concepts(outcome_events)
    scoped = held.join(persons_having_all(held, lists), "person_id", "inner")
    mi = mutual_information(scoped, by=["list_id"])
    listed = lists.select("list_id", "concept_id").distinct().withColumn("_listed", F.lit(True))
    return (mi.join(F.broadcast(listed), ["list_id", "concept_id"], "left")
            .select("list_id", "concept_id",
                    F.when(F.col("_listed"), F.lit(None).cast("double")).otherwise(F.col("mutual_information"))
                    .alias("cmi")))


def screening_lists(concept: DataFrame, concept_set_members: DataFrame,
                    anchor_set: str = C.DIAGNOSIS_NARROW_SET, follow_up_set: str = C.POST_INFECTION_SET,
                    n_follow_up: int = 3, visit_name: str = "Emergency Room Visit") -> DataFrame:
    """The five condition lists of concept screening as ``(list_id, concept_id)``.

    List 1 is the anchor diagnosis D; lists 2..4 are D with each of the
    ``n_follow_up`` smallest follow-up condition ids; list 5 is the visit
    concept named exactly ``visit_name``.  The lists come from the fixed-size
    code-set tables; nothing is collected.
    """
    from pyspark.sql import Window

    anchor = C.set_concepts(concept_set_members, [anchor_set])
    follow = (C.set_concepts(concept_set_members, [follow_up_set])
              .withColumn("_r", F.row_number().over(Window.orderBy("concept_id")))
              .where(F.col("_r") <= n_follow_up))
    visit = concept.where(F.col("concept_name") == visit_name).agg(F.min("concept_id").alias("concept_id"))
    parts = [anchor.withColumn("list_id", F.lit(1))]
    for i in range(n_follow_up):
        parts.append(anchor.withColumn("list_id", F.lit(2 + i)))
        parts.append(follow.where(F.col("_r") == i + 1).select("concept_id").withColumn("list_id", F.lit(2 + i)))
    parts.append(visit.where(F.col("concept_id").isNotNull()).withColumn("list_id", F.lit(2 + n_follow_up)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("list_id", F.col("concept_id").cast("bigint").alias("concept_id"))


def concept_screening(outcome_events: DataFrame, lists: DataFrame, n_lists: int = 5) -> DataFrame:
    """MI plus one conditional score per list, nulls as 0, and their mean ``cmi``."""
    base = concept_mutual_information(outcome_events)
    cond = conditional_mutual_information(outcome_events, lists)
    wide = cond.groupBy("concept_id").agg(*[
        F.max(F.when(F.col("list_id") == i, F.col("cmi"))).alias(f"cmi{i}") for i in range(1, n_lists + 1)])
    filled = {f"cmi{i}": F.coalesce(F.col(f"cmi{i}"), F.lit(0.0)) for i in range(1, n_lists + 1)}
    mean = sum((F.col(f"cmi{i}") for i in range(1, n_lists + 1)), F.lit(0.0)) / n_lists
    return (base.join(wide, "concept_id", "left")
            .withColumns(filled)
            .withColumn("mutual_information", F.coalesce("mutual_information", F.lit(0.0)))
            .withColumn("cmi", F.round(mean, MI_DECIMALS))
            .select("concept_id", "concept_name", "domain_id", "mutual_information", "cmi",
                    *[f"cmi{i}" for i in range(1, n_lists + 1)],
                    "count_all", "count_pos", "count_all_distinct_person", "count_pos_distinct_person"))


def top_concepts(screening: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` concepts with the highest screening score, numbered by ``position``.

    Distributed top-k (``orderBy`` + ``limit``); only the kept rows are numbered.
    """
    from pyspark.sql import Window

    order = [F.col("cmi").desc(), F.col("mutual_information").desc(), F.col("concept_id").asc()]
    top = screening.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "concept_id", "concept_name", "cmi", "mutual_information")


def concept_prevalence_approx(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct persons per concept with HyperLogLog++ sketches.

    Partial sketches merge map-side, so a concept held by most persons never
    funnels its rows into one task.
    """
    return (events.where(F.col("concept_id").isNotNull())
            .groupBy("concept_id")
            .agg(F.approx_count_distinct("person_id", rsd=relative_error).cast("bigint").alias("n_persons")))

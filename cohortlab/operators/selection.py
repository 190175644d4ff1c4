"""Feature lineage, importance roll-ups and importance-based feature selection.

Matrix column names encode their source: ``<feature_id>_<stat>`` for event
features (a letter of ``abcsx`` and digits) and ``<test_id>_<stat>`` for lab
tests (four or more digits).  Importance tables have one row per matrix
column, so they are bounded by the matrix width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators import models as M

FEATURE_ID_PATTERN = r"^([abcsx][0-9]+)(_|$)"
LAB_ID_PATTERN = r"^([0-9]{4,})(_|$)"

#: Profile columns of each importance category; feature ids are Conditions,
#: lab ids Measurements and site columns Data source.
CATEGORY_COLUMNS = {
    "Demographics": ("year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"),
    "Vaccine": ("vaccine_txn", "vax_time_to_covid"),
    "COVID diagnosis": ("num_covid_episodes", "total_episode_length", "max_episode_length",
                        "months_from_covid_index", "months_from_first_covid"),
    "Visits": ("covid_index_to_last_visit_end", "months_from_last_visit", "months_from_first_visit",
               "num_visits", "max_visit_length", "total_visit_length"),
    "Data source": ("months_from_observation_end", "covid_index_to_observation_end"),
}
CATEGORIES = ("Demographics", "Vaccine", "COVID diagnosis", "Visits", "Data source", "Conditions", "Measurements")


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def feature_lineage(names: DataFrame, feature_map: DataFrame, concept: DataFrame) -> DataFrame:
    """Recover feature id or lab id from each column name and attach names and domain.

    ``names`` has one column ``feature``.  Profile columns get four nulls.
    """
    fnames = feature_map.where(F.col("feature_id").isNotNull()).groupBy("feature_id").agg(
        F.min("feature_name").alias("feature_name"))
    vocab = concept.select(F.col("concept_id").alias("lab_id"), "concept_name", "domain_id")
    parsed = names.select("feature").distinct().select(
        "feature",
        _nonempty(F.regexp_extract("feature", FEATURE_ID_PATTERN, 1)).alias("feature_id"),
        F.expr(f"try_cast(nullif(regexp_extract(feature, '{LAB_ID_PATTERN}', 1), '') as bigint)").alias("lab_id"))
    return (parsed.join(fnames, "feature_id", "left").join(vocab, "lab_id", "left")
            .select("feature", "feature_id", "feature_name", "lab_id", "concept_name", "domain_id"))


def column_names(spark, columns: list[str]) -> DataFrame:
    """A one-column table of matrix column names (bounded by the matrix width)."""
    return spark.createDataFrame([(c,) for c in columns], "feature string")


def group_of(feature_id: Column, lab_id: Column, feature: Column) -> Column:
    return (F.when(feature_id.isNotNull(), feature_id)
            .when(lab_id.isNotNull(), lab_id.cast("string"))
            .when(feature.rlike("[0-9]{2}"), F.lit("site"))
            .otherwise(feature))


def importance_by_group(importance: DataFrame, lineage: DataFrame) -> DataFrame:
    """Attach each column's group and the group's summed importance (5 decimals)."""
    joined = importance.join(lineage.select("feature", "feature_id", "lab_id"), "feature", "left")
    grouped = joined.withColumn("group", group_of(F.col("feature_id"), F.col("lab_id"), F.col("feature")))
    return grouped.select("feature", "importance", "rank", "group",
                          F.round(F.sum("importance").over(Window.partitionBy("group")), 5)
                          .alias("group_importance"))


def category_of(feature: Column, group: Column, feature_id: Column, lab_id: Column) -> Column:
    expr = F.when(feature.isin(list(CATEGORY_COLUMNS["Demographics"])), F.lit("Demographics"))
    for name in ("Vaccine", "COVID diagnosis", "Visits", "Data source"):
        expr = expr.when(feature.isin(list(CATEGORY_COLUMNS[name])), F.lit(name))
    return (expr.when(group == "site", F.lit("Data source"))
            .when(feature_id.isNotNull(), F.lit("Conditions"))
            .when(lab_id.isNotNull(), F.lit("Measurements")))


def importance_by_category(grouped: DataFrame, lineage: DataFrame) -> DataFrame:
    """Roll groups into seven categories with summed importance; unmapped groups get nulls."""
    joined = grouped.join(lineage.select("feature", "feature_id", "lab_id"), "feature", "left")
    cat = joined.withColumn("category", category_of(F.col("feature"), F.col("group"), F.col("feature_id"),
                                                    F.col("lab_id")))
    total = F.sum("importance").over(Window.partitionBy("category"))
    return cat.select("feature", "group", "category", "importance",
                      F.when(F.col("category").isNotNull(), F.round(total, 5)).alias("category_importance"))


def columns_of_category(lineage: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Matrix columns per category (bounded by the matrix width)."""
    rows = (lineage.withColumn("group", group_of(F.col("feature_id"), F.col("lab_id"), F.col("feature")))
            .withColumn("category", category_of(F.col("feature"), F.col("group"), F.col("feature_id"),
                                                F.col("lab_id")))
            .select("feature", "category").collect())
    cat = {r.feature: r.category for r in rows}
    return {c: [f for f in columns if cat.get(f) == c] for c in CATEGORIES}


def select_grouped(importance: DataFrame, lineage: DataFrame, n_keep: int) -> DataFrame:
    """One representative per event or lab group, then fill to ``n_keep`` by importance.

    The representative is the group's most important column (ties by name).
    All representatives are kept (role ``group``), then ``max(0, n_keep -
    groups)`` other columns (role ``fill``), each part ordered by importance
    descending then name; ``position`` numbers the kept columns.
    """
    joined = importance.join(lineage.select("feature", "feature_id", "lab_id"), "feature", "left")
    grp = F.coalesce(F.col("feature_id"), F.col("lab_id").cast("string"))
    ranked = joined.withColumn("_g", grp).withColumn(
        "_r", F.when(F.col("_g").isNotNull(), F.row_number().over(
            Window.partitionBy("_g").orderBy(F.col("importance").desc(), F.col("feature").asc()))))
    order = [F.col("importance").desc(), F.col("feature").asc()]
    reps = ranked.where(F.col("_r") == 1)
    n_groups = reps.count()
    rest = ranked.where(F.col("_r").isNull() | (F.col("_r") > 1))
    fill = max(0, n_keep - n_groups)
    picked_reps = reps.withColumn("_o", F.row_number().over(Window.orderBy(*order))).withColumn("role", F.lit("group"))
    picked_rest = (rest.withColumn("_o", F.row_number().over(Window.orderBy(*order)))
                   .where(F.col("_o") <= fill).withColumn("_o", F.col("_o") + F.lit(n_groups))
                   .withColumn("role", F.lit("fill")))
    return (picked_reps.unionByName(picked_rest)
            .select("feature", F.col("_o").cast("int").alias("position"), "role"))


def selected_columns(selection: DataFrame) -> list[str]:
    """Kept column names in position order (bounded by ``n_keep``)."""
    return [r.feature for r in selection.orderBy("position").select("feature").collect()]


def select_in_rounds(matrix: DataFrame, columns: list[str], folds: DataFrame, lineage: DataFrame,
                     rounds: tuple[int, ...] = (96, 80), spec: M.ModelSpec = M.ModelSpec(),
                     parallelism: int = 4, rank_final: bool = True, packed: list[str] | None = None) -> tuple[DataFrame, list[str], list[list[str]]]:
    """Rank, select and re-rank for each round, then rank the finally kept columns.

    Returns the final importance table (``feature, importance, rank``), the
    final column list and the kept list of every round. Without ``rank_final``
    the table is that of the last round, which saves a cross-validation.
    """
    kept_rounds = []
    current = list(columns)
    for n_keep in rounds:
        cv = M.cross_validate(matrix, current, folds, spec, parallelism=parallelism, packed=packed)
        importance = M.feature_importance(cv)
        current = selected_columns(select_grouped(importance, lineage, n_keep))
        kept_rounds.append(current)
    if not rank_final:
        return importance, current, kept_rounds
    final = M.cross_validate(matrix, current, folds, spec, parallelism=parallelism, packed=packed)
    return M.feature_importance(final), current, kept_rounds

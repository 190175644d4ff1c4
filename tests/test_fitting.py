"""Widening, fitting and cross-validation on a small made-up table whose label follows one column."""

from pyspark.sql import functions as F

from cohortlab.operators import models as M
from cohortlab.operators.temporal import pack_blocks, statistic_blocks, widen


def test_fits_score_every_person_and_find_the_telling_column(spark):
    rows = [(f"p{k}", float(k % 2), float(k % 7), k % 2) for k in range(60)] + [("unlabelled", 1.0, 0.0, None)]
    matrix = spark.createDataFrame(rows, "person_id string, tells double, noise double, pasc int")
    model = M.fit_classifier(matrix, ["tells", "noise"])
    assert {r.prediction == int(r.person_id[1:]) % 2 for r in M.score(model, matrix).collect() if r.person_id != "unlabelled"} == {True}
    folds = M.stratified_folds(matrix.where("pasc is not null"), k=3)
    cv = M.cross_validate(matrix, ["tells", "noise"], folds, k=3)
    assert sorted(r.person_id for r in cv.predictions.collect()) == sorted(r[0] for r in rows[:-1])
    assert M.feature_importance(cv).orderBy("rank").first().feature == "tells"
    plan = cv.predictions._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan  # one pass over the matrix, not one per fold
    own = {r.person_id: r.fold for r in folds.collect()}
    by_model = [{r.person_id: r.probability for r in M.score(model, matrix).collect()} for model in cv.models]
    assert all(r.oof_score == by_model[own[r.person_id]][r.person_id] for r in cv.predictions.collect())


def test_entries_become_columns_and_gaps_are_filled(spark):
    spine = spark.createDataFrame([("a", 1), ("b", 2)], "person_id string, age int")
    entries = spark.createDataFrame([("a", "x1_total", 3.0), ("a", "other", 9.0), ("c", "x1_total", 5.0)], "person_id string, name string, value double")
    rows = widen(spine, entries, ["person_id"], ["7_n", "x1_total"]).orderBy("person_id").collect()
    assert [tuple(r) for r in rows] == [("a", 1, 0.0, 3.0), ("b", 2, 0.0, 0.0)]
    assert rows[0].asDict().keys() == {"person_id", "age", "7_n", "x1_total"}


def test_a_model_reads_its_columns_from_an_array(spark):
    rows = [(f"p{k}", [float(k % 7), float(k % 2), 1.0], k % 2) for k in range(60)]
    matrix = spark.createDataFrame(rows, "person_id string, numbers array<double>, pasc int")
    model = M.fit_classifier(matrix, ["tells", "noise"], packed=["noise", "tells", "unused"])
    assert all(r.prediction == int(r.person_id[1:]) % 2 for r in M.score(model, matrix).collect())


def test_blocks_stand_in_their_order_and_gaps_are_zeros(spark):
    spine = spark.createDataFrame([("a",), ("b",)], "person_id string")
    stats = spark.createDataFrame([("a", 7, 1, None), ("a", 9, 3, 4), ("c", 7, 5, 5)], "person_id string, id int, x int, y int")
    blocks = statistic_blocks(stats, ["person_id"], "id", {"both": ["x", "y"], "last": ["y"]})
    packed = pack_blocks(spine, blocks, ["person_id"], [("both", [9, 8, 7], 2), ("last", [9], 1), ("none", [], 3)])
    assert {r.person_id: r.numbers for r in packed.collect()} == {"a": [3, 4, 0, 0, 1, 0, 4], "b": [0] * 7}


def test_training_rows_are_computed_in_their_own_partitions(spark):
    rows = spark.range(0, 400, 1, 16).selectExpr("string(id) AS person_id", "double(id % 7) AS a", "int(id % 2) AS pasc")
    rows = rows.withColumn("part", F.spark_partition_id().cast("double"))
    _, merged, held, _ = M._assembled(rows, ["a", "part"], "pasc", M.ModelSpec())
    assert merged.rdd.getNumPartitions() == 1 and held.storageLevel.useMemory
    plan = merged._jdf.queryExecution().executedPlan().toString()
    held.unpersist()
    assert plan.index("Coalesce") < plan.index("InMemoryTableScan")

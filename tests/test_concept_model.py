"""What the single-model jobs leave in their workspace, and that late records stay out of the cutoff matrix."""

import datetime
import os

from cohortlab.jobs import modeling
from cohortlab.operators import doses as D
from cohortlab.operators.events import cohort_lab_tests


def test_doses_from_a_week_before_index_on_are_left_out(spark):
    day = lambda d: datetime.date(2021, 6, d)
    doses = spark.createDataFrame([("a", day(1)), ("a", day(8)), ("a", day(20)), ("b", day(1))], "person_id string, vax_date date")
    cohort = spark.createDataFrame([("a", day(15))], "person_id string, covid_index date")
    assert [tuple(r) for r in D.doses_before(doses, cohort).collect()] == [("a", day(1))]


def test_lab_tests_are_listed_without_the_lab_log(spark):
    day = datetime.date(2021, 6, 1)
    rows = [("m1", "a", 7, day), ("m1", "a", 7, day), ("m2", "a", 8, None), ("m3", "b", 9, day), ("m4", "c", 10, day), ("m5", "a", None, day)]
    results = spark.createDataFrame(rows, "measurement_id string, person_id string, measurement_concept_id long, measurement_date date")
    cohort = spark.createDataFrame([("a", day), ("c", None)], "person_id string, covid_index date")
    tests = cohort_lab_tests(results, cohort)
    assert [r.measurement_concept_id for r in tests.collect()] == [7]
    assert "hashpartitioning(measurement_id#" not in tests._jdf.queryExecution().executedPlan().toString()


def test_cross_validation_selection_and_cutoff_matrix(spark, data_root):
    folder, printed = os.path.join(data_root, "sf0.001"), []
    oof = modeling.cross_validate(spark, folder, printed.append)
    assert oof.count() == oof.select("person_id").distinct().count() > 0
    assert "auroc" in printed[0]
    kept = modeling.feature_select_grouped(spark, folder).orderBy("position").collect()
    ws = modeling.ConceptModel(spark, folder).ws
    assert spark.read.parquet(ws.path("matrix_selected")).columns[3:] == [r.feature for r in kept]
    early = modeling.feature_matrix_cutoff(spark, folder)
    assert "vaccine_txn" in early.columns and "num_visits" not in early.columns
    late = [c for c in early.columns if c.endswith(("_during", "_after", "_a1w"))]
    assert late and early.where(" or ".join(f"`{c}` <> 0" for c in late)).count() == 0

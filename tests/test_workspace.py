"""Stages are read back only when whole, and only for the files they were made from."""

import os

import pytest

from cohortlab.operators import models as M
from cohortlab.plans.workspace import Workspace


@pytest.fixture
def space(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "stages"))


def test_a_whole_stage_is_reused_and_a_stopped_one_rebuilt(spark, space):
    assert space.table("t", lambda: spark.range(3)).count() == 3
    assert space.table("t", lambda: spark.range(5)).count() == 3
    os.remove(space.path("t") + "/_SUCCESS")
    assert space.table("t", lambda: spark.range(5)).count() == 5


def test_a_value_is_written_once(space):
    assert space.json("v", lambda: ["a", 1]) == ["a", 1]
    assert space.json("v", lambda: None) == ["a", 1]


def test_a_half_saved_model_is_fitted_again(spark, space):
    matrix = spark.createDataFrame([(f"p{k}", float(k % 2), k % 2) for k in range(20)], "person_id string, x double, pasc int")
    fits = []

    def fit():
        fits.append(1)
        return M.fit_classifier(matrix, ["x"], spec=M.ModelSpec("logistic"))

    # Only the part that Spark saves first.
    spark.createDataFrame([("{}",)], "value string").write.text(space.path("m") + "/metadata")
    space.model("m", fit)
    assert M.training_columns(space.model("m", fit)) == ["x"] and len(fits) == 1


def test_changed_files_get_a_workspace_of_their_own(spark, tmp_path):
    folder = str(tmp_path / "data")
    spark.range(3).write.parquet(folder + "/t.parquet")
    first = Workspace.for_input(spark, "job", folder).root
    assert Workspace.for_input(spark, "job", folder).root == first
    spark.range(4).write.mode("append").parquet(folder + "/t.parquet")
    assert Workspace.for_input(spark, "job", folder).root != first

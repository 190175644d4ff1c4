"""Written, resumable stages below the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import work_folder


def input_stamp(spark: SparkSession, data_dir: str) -> str:
    """A number that changes with the names, sizes and times of the folder's Parquet files. No content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(data_dir))
    return str(files.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()[0])


def input_key(data_dir: str, *params) -> str:
    """A short key for one input folder and parameter set."""
    text = json.dumps([os.path.abspath(data_dir) if "://" not in data_dir else data_dir, *map(str, params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class Workspace:
    """Stage tables of one run: ``<root>/<stage>`` as Parquet with a success marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, job: str, data_dir: str, *params) -> "Workspace":
        """The workspace of a job over a folder as it is now: changed files give another one."""
        return cls(spark, work_folder(spark, job, input_key(data_dir, input_stamp(spark, data_dir), *params)))

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def done(self, stage: str) -> bool:
        """Whether the stage holds the marker that Spark writes after all files are in place."""
        try:
            self.spark.read.text(self.path(stage) + "/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def table(self, stage: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Read the stage if it was written completely, else build, write and read it back.

        A write that was stopped, even while its files were moved into place,
        leaves no marker, and the stage is rebuilt on the next run.
        """
        if not self.done(stage):
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.path(stage))
        return self.spark.read.parquet(self.path(stage))

    def json(self, stage: str, build: Callable[[], object]) -> object:
        """A small JSON document (such as a column list), written once."""
        path = self.path(stage) + ".json"
        if self.done(stage + ".json"):
            return json.loads("".join(r.value for r in self.spark.read.text(path).collect()))
        value = build()
        self.spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.mode(
            "overwrite").text(path)
        return value

    def model(self, stage: str, build: Callable[[], PipelineModel]) -> PipelineModel:
        """Load a fitted model, or fit and save it. A saved model counts once its own small marker is written, last."""
        path, marker = self.path(stage), stage + "_saved"
        if not self.done(marker + ".json"):
            build().write().overwrite().save(path)
            self.json(marker, lambda: True)
        return PipelineModel.load(path)

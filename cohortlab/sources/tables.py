"""Named extract tables, read lazily with their declared types.

A folder holds one Parquet file (or directory) per table, named ``<table>.parquet``.  A catalogue can bind names to other
files instead, delimited text with a header among them, for the whole extract or for one split of the cohort.  Reads are
lazy, so column pruning and filters reach the scan; of delimited files only the header is read until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.schemas import declared, typed

#: Tables of the clinical extract, in the order the preparation stage uses them.
CLINICAL_TABLES = (
    "concept",
    "concept_set_members",
    "bundle_pins",
    "person",
    "cohort",
    "condition_occurrence",
    "drug_exposure",
    "procedure_occurrence",
    "observation",
    "measurement",
    "visit_occurrence",
    "observation_period",
)


class MissingTableError(FileNotFoundError):
    """A table a job needs is not in the folder."""


@dataclass(frozen=True)
class Files:
    """Where a table lies: Parquet, or ``csv`` with a header in each file and, where text may hold line ends, ``multiline``."""

    paths: tuple[str, ...]
    fmt: str = "parquet"
    multiline: bool = False


def read_delimited(spark: SparkSession, files: Files) -> DataFrame:
    """Text columns named by the headers. Every path may have its own columns in its own order."""
    reader = spark.read.options(header=True, escape='"', inferSchema=False, multiLine=files.multiline)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (reader.csv(path) for path in files.paths))


class Tables:
    """Lazy, memoised access to named tables: those bound to files, and for the rest the files of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", bound: dict[str, Files] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.bound = bound or {}
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def files(self, name: str) -> Files:
        return self.bound.get(name) or Files((self.path(name),), self.fmt)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            files, schema = self.files(name), declared(name)
            rows = read_delimited(self.spark, files) if files.fmt == "csv" else self.spark.read.format(files.fmt).load(list(files.paths))
            if schema is not None and [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in schema]:
                rows = typed(rows, schema)
            self._frames[name] = rows
        return self._frames[name]

    def require(self, *names: str) -> None:
        """Fail early, naming every missing table, before any work starts."""
        missing = [n for n in names if not all(_exists(self.spark, self.files(n).fmt, p) for p in self.files(n).paths)]
        if missing:
            raise MissingTableError(f"missing tables in {self.folder}: {', '.join(missing)}")


@dataclass
class Catalog:
    """Files bound to table names, for the whole extract or for one split of the cohort."""

    spark: SparkSession
    folder: str
    bound: dict[tuple[str | None, str], Files] = field(default_factory=dict)

    def bind(self, table: str, *paths: str, fmt: str = "csv", split: str | None = None, multiline: bool = False) -> None:
        self.bound[split, table] = Files(paths, fmt, multiline)

    def tables(self, split: str | None = None) -> Tables:
        """The tables of a split: its own files where it has some, else those of the whole extract."""
        names = {name: files for (owner, name), files in self.bound.items() if owner is None}
        names |= {name: files for (owner, name), files in self.bound.items() if owner == split}
        return Tables(self.spark, self.folder, bound=names)


def _exists(spark: SparkSession, fmt: str, path: str) -> bool:
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True

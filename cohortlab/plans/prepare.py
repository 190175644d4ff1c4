"""Preparation: raw records to the person-level tables of both cohort splits.

Per split the stage writes the person profile, the lab log of that split's
persons and the feature-tagged events.  The concept-to-feature dictionary is
fitted on training persons only (screening uses training outcomes) and
reused unchanged for the hold-out split, so hold-out concepts unseen in
training get no feature.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.joins import dealt_by_person
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators.association import events_with_outcome
from cohortlab.operators.events import EVENT_COLUMNS, align_labs, cohort_lab_days, tag_event_features
from cohortlab.operators.profile import completeness
from cohortlab.plans.workspace import Workspace
from cohortlab.sources.tables import CLINICAL_TABLES

SPLITS = ("train", "holdout")


class PreparedTables:
    """The written person tables of one extract, read back lazily.

    With ``fit_persons``, concepts are screened on those training persons alone.
    What depends on the screening then has stages of its own, named by ``tag``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 fit_persons: DataFrame | None = None, tag: str = ""):
        self.pipeline = CohortPipeline(spark, data_dir)
        self.pipeline.tables.require(*CLINICAL_TABLES)
        self.ws = workspace or Workspace.for_input(spark, "prepared", data_dir)
        self.fit_persons = fit_persons
        self.tag = "" if fit_persons is None else f"_{tag}"

    def _split(self, df: DataFrame, split: str) -> DataFrame:
        return df.join(self.pipeline.split_persons(split), "person_id", "left_semi")

    @property
    def aligned(self) -> DataFrame:
        return self.ws.table("aligned", lambda: self.pipeline.aligned)

    @property
    def outcome_events(self) -> DataFrame:
        """Training persons' events with days to outcome, written once for all scores.

        The log is dealt out by person first: copies are then dropped and outcomes joined without moving its names again.
        """
        def build():
            self.pipeline.aligned = self.aligned
            return events_with_outcome(self._dealt(self.aligned), self.pipeline["cohort"], split="train")
        return self.ws.table("outcome_events", build)

    @property
    def screening(self) -> DataFrame:
        def build():
            p = self.pipeline
            p.outcome_events = self.outcome_events
            if self.fit_persons is not None:
                p.outcome_events = p.outcome_events.join(self.fit_persons, "person_id", "left_semi")
            return p.screening
        return self.ws.table(f"screening{self.tag}", build)

    @property
    def feature_map(self) -> DataFrame:
        def build():
            self.pipeline.screening = self.screening
            return self.pipeline.scored_feature_map
        return self.ws.table(f"feature_map{self.tag}", build)

    @cached_property
    def _records(self) -> int:
        return self.aligned.count() + self.pipeline["measurement"].count()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Histories in one partition a person. All have equally many partitions, so events and lab results meet unmoved."""
        return dealt_by_person(rows, self._records)

    @property
    def tagged_events(self) -> DataFrame:
        """The tagged events of all persons, in the cohort or not, dealt out by person: one scan of the aligned log and of the map."""
        return tag_event_features(self._dealt(self.aligned), self.feature_map)

    @property
    def lab_histories(self) -> DataFrame:
        """The lab log of all persons, dealt out by person."""
        return align_labs(self._dealt(self.pipeline["measurement"]), self.pipeline["cohort"])

    @property
    def lab_days(self) -> DataFrame:
        """The days with lab results of all persons with an index date, dealt out by person."""
        return cohort_lab_days(self._dealt(self.pipeline["measurement"]), self.pipeline["cohort"])

    @property
    def profiles(self) -> DataFrame:
        """The profiles of the whole cohort, written once for both splits; diagnoses are read from the written log."""
        def build():
            self.pipeline.events = self.aligned.select(*EVENT_COLUMNS)
            return self.pipeline.profile
        return self.ws.table("profiles", build)

    def profile(self, split: str) -> DataFrame:
        return self.ws.table(f"profile_{split}", lambda: self._split(self.profiles, split))

    @property
    def cohort_labs(self) -> DataFrame:
        """The lab log of the whole cohort with each person's split, written once for both splits."""
        splits = self.pipeline["cohort"].select("person_id", "split")
        return self.ws.table("labs", lambda: self.lab_histories.join(splits, "person_id"))

    def labs(self, split: str) -> DataFrame:
        return self.ws.table(f"labs_{split}", lambda: self.cohort_labs.where(F.col("split") == split).drop("split"))

    def tagged(self, split: str) -> DataFrame:
        def build():
            aligned = self._split(self.aligned, split)
            return tag_event_features(aligned, self.feature_map)
        return self.ws.table(f"tagged_{split}{self.tag}", build)

    def dealt_events(self, split: str) -> DataFrame:
        """The split's tagged events dealt out by person: their statistics are taken without moving again."""
        return self._dealt(self.tagged(split))

    def dealt_labs(self, split: str) -> DataFrame:
        return self._dealt(self.labs(split))

    def completeness(self, split: str) -> DataFrame:
        """The completeness of the split's persons, from the written logs."""
        return self.ws.table(f"completeness_{split}", lambda: completeness(self._split(self.aligned, split), self.labs(split)))

    def build_all(self) -> None:
        for split in SPLITS:
            self.profile(split)
            self.labs(split)
            self.tagged(split)

    def persons(self) -> DataFrame:
        """One row per cohort person with split, label and days to outcome."""
        self.build_all()
        parts = [self.profile(s).select("person_id", F.lit(s).alias("split"), F.col("pasc").cast("int"),
                                        "time_to_pasc") for s in SPLITS]
        return parts[0].unionByName(parts[1])


def person_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profile, lab log and tagged events per split; return the cohort's labels."""
    return PreparedTables(spark, data_dir).persons()

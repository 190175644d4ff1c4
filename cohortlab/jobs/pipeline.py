"""The shared stages of the workflow over one extract folder.

Each stage is a lazy DataFrame built once per ``CohortPipeline`` and reused
by later stages, so a job builds one plan from raw tables to its result and
Catalyst can prune columns and push filters all the way to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import association as A
from cohortlab.operators import concepts as C
from cohortlab.operators import doses as D
from cohortlab.operators import episodes as E
from cohortlab.operators import events as V
from cohortlab.operators import profile as P
from cohortlab.sources.tables import Tables


class CohortPipeline:
    """Memoised workflow stages over the tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    # -- curation ---------------------------------------------------------
    @cached_property
    def bundles(self) -> DataFrame:
        return C.resolve_bundle_versions(self["bundle_pins"], self["concept_set_members"])

    @cached_property
    def set_members(self) -> DataFrame:
        return C.current_set_members(self["concept_set_members"], self["bundle_pins"])

    @cached_property
    def custom_sets(self) -> DataFrame:
        return C.custom_concept_sets(self["concept_set_members"], self["concept"])

    # -- event log ----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return V.merge_events(self["concept"], self.tables)

    @cached_property
    def aligned(self) -> DataFrame:
        return V.align_events(self.events, self["cohort"])

    @cached_property
    def labs(self) -> DataFrame:
        return V.align_labs(self["measurement"], self["cohort"])

    # -- association ----------------------------------------------------------
    @cached_property
    def outcome_events(self) -> DataFrame:
        return A.events_with_outcome(self.aligned, self["cohort"], split="train")

    @cached_property
    def screening_lists(self) -> DataFrame:
        return A.screening_lists(self["concept"], self["concept_set_members"])

    @cached_property
    def screening(self) -> DataFrame:
        return A.concept_screening(self.outcome_events, self.screening_lists)

    @cached_property
    def feature_map(self) -> DataFrame:
        return C.concept_feature_map(self.screening, self.set_members, self.custom_sets,
                                     self["concept_set_members"])

    @cached_property
    def scored_feature_map(self) -> DataFrame:
        scores = self.screening.select("concept_id", "mutual_information", "cmi")
        return self.feature_map.join(scores, "concept_id", "left")

    @cached_property
    def tagged(self) -> DataFrame:
        return V.tag_event_features(self.aligned, self.scored_feature_map)

    # -- evidence, episodes, doses -----------------------------------------
    @cached_property
    def evidence(self) -> DataFrame:
        return E.index_evidence(self["measurement"], self.events, self["concept"], self["concept_set_members"])

    @cached_property
    def episodes(self) -> DataFrame:
        return E.assign_episodes(self.evidence, self["cohort"])

    @cached_property
    def episode_summary(self) -> DataFrame:
        return E.summarise_episodes(self.episodes, self["cohort"])

    @cached_property
    def doses(self) -> DataFrame:
        return D.extract_doses(self["drug_exposure"], self["procedure_occurrence"], self["concept_set_members"],
                               self["concept"])

    @cached_property
    def doses_same_day(self) -> DataFrame:
        return D.resolve_same_day(self.doses)

    @cached_property
    def doses_spaced(self) -> DataFrame:
        return D.drop_close_doses(self.doses_same_day)

    @cached_property
    def dose_series(self) -> DataFrame:
        return D.dose_series(self.doses_spaced)

    @cached_property
    def dose_to_index(self) -> DataFrame:
        return D.doses_to_index(self.dose_series, self["cohort"], self["person"])

    # -- profile ------------------------------------------------------------
    @cached_property
    def demographics(self) -> DataFrame:
        return P.demographics(self["person"])

    @cached_property
    def visits(self) -> DataFrame:
        return P.visit_summary(self["visit_occurrence"], self["cohort"])

    @cached_property
    def observation_periods(self) -> DataFrame:
        return P.observation_period_summary(self["observation_period"], self["cohort"])

    @cached_property
    def profile(self) -> DataFrame:
        return P.person_profile(self["cohort"], self.demographics, self.dose_to_index, self.episode_summary,
                                self.observation_periods, self.visits)

    @cached_property
    def completeness(self) -> DataFrame:
        return P.completeness(self.aligned, self.labs)

    def split_persons(self, split: str) -> DataFrame:
        return self["cohort"].where(F.col("split") == split).select("person_id")

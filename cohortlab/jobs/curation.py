"""Jobs for concept-set curation: bundles, current members, custom sets, feature map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.pipeline import CohortPipeline
from cohortlab.operators import concepts as C
from cohortlab.plans.prepare import PreparedTables

#: Bundle pins resolved to current code-set versions.
BUNDLE_VERSION_RESOLVE_SQL = "WITH " + Q.BUNDLES + " SELECT * FROM bundles"
#: Members of current versions with bundle tags and member counts.
CURRENT_SET_MEMBERS_SQL = "WITH " + Q.SET_MEMBERS + " SELECT * FROM set_members"
#: Custom set x001 from every version of the post-infection set.
CONCEPT_SET_FROM_SET_SQL = """SELECT DISTINCT concept_id, concept_name, 'post infection' AS custom_set_name,
  'x001' AS custom_set_id FROM concept_set_members WHERE concept_set_name = 'Post-infection conditions'"""
#: Custom set x002 from exact vocabulary names.
CONCEPT_SET_FROM_LIST_SQL = """SELECT concept_id, concept_name, 'hospital visit' AS custom_set_name,
  'x002' AS custom_set_id FROM concept
  WHERE concept_name IN ('Inpatient Visit', 'Emergency Room Visit', 'Emergency Room and Inpatient Visit')"""
#: Custom sets x003..x005 from substring, prefix and case-insensitive regex rules.
CONCEPT_SET_FROM_PATTERN_SQL = """SELECT DISTINCT * FROM (
  SELECT concept_id, concept_name, 'surgical removal' AS custom_set_name, 'x003' AS custom_set_id FROM concept
  WHERE contains(concept_name, 'ectomy')
  UNION ALL SELECT concept_id, concept_name, 'chronic', 'x004' FROM concept WHERE starts_with(concept_name, 'Chronic ')
  UNION ALL SELECT concept_id, concept_name, 'virus test', 'x005' FROM concept
  WHERE regexp_matches(concept_name, 'virus.*(rna|antigen)', 'i'))"""
#: The pattern sets without Condition and Observation concepts (null domains drop).
CONCEPT_SET_DOMAIN_FILTER_SQL = ("SELECT p.* FROM (" + CONCEPT_SET_FROM_PATTERN_SQL + """) p
  JOIN concept c ON c.concept_id = p.concept_id
  WHERE c.domain_id IS NOT NULL AND c.domain_id NOT IN ('Condition', 'Observation')""")
#: All custom sets from ordered rules.
CUSTOM_CONCEPT_SETS_SQL = "WITH " + Q.CUSTOM_SETS + " SELECT * FROM custom_sets"
#: Concept -> feature dictionary over the screened training concepts.
CONCEPT_FEATURE_MAP_SQL = "WITH " + Q.FEATURE_MAP + " SELECT * FROM feature_map"

PATTERN_RULES = (
    C.FromPattern("x003", "surgical removal", "contains", "ectomy"),
    C.FromPattern("x004", "chronic", "startswith", "Chronic "),
    C.FromPattern("x005", "virus test", "rlike", "virus.*(rna|antigen)"),
)


def bundle_version_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve bundle pins to current code-set versions."""
    return CohortPipeline(spark, data_dir).bundles


def current_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of current code-set versions with bundle tags and member counts."""
    return CohortPipeline(spark, data_dir).set_members


def concept_set_from_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom set 'post infection' from every version of the post-infection code set."""
    p = CohortPipeline(spark, data_dir)
    return C.concept_set_from_set(p["concept_set_members"], C.POST_INFECTION_SET, "post infection", "x001")


def concept_set_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom set 'hospital visit' from exact vocabulary names."""
    p = CohortPipeline(spark, data_dir)
    return C.concept_set_from_list(p["concept"], "hospital visit", "x002",
                                   names=["Inpatient Visit", "Emergency Room Visit",
                                          "Emergency Room and Inpatient Visit"])


def concept_set_from_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom sets by name substring, prefix and regular expression."""
    return C.concept_set_from_pattern(CohortPipeline(spark, data_dir)["concept"], list(PATTERN_RULES))


def concept_set_domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pattern sets restricted away from Condition and Observation concepts."""
    p = CohortPipeline(spark, data_dir)
    return C.concept_set_domain_filter(concept_set_from_pattern(spark, data_dir), p["concept"],
                                       excludes=["Condition", "Observation"])


def custom_concept_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All custom concept sets from the ordered default rules."""
    return CohortPipeline(spark, data_dir).custom_sets


def concept_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept -> feature dictionary for the concepts seen in training events."""
    prepared = PreparedTables(spark, data_dir)
    prepared.pipeline.screening = prepared.screening
    return prepared.pipeline.feature_map

"""Concept-set curation: versions, bundles, custom sets and the feature map.

Code sets are versioned: a version (``codeset_id``) is *current* when it is the
most recent version and not archived.  Bundles pin versions; pins to outdated
versions are moved to the current version of the same set.  Custom sets are
built from ordered rules over the vocabulary, and the feature map ties every
screened concept to the features (concept, set, bundle, custom set) it feeds.
These tables have a fixed size that does not grow with the event data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.joins import broadcast_if_small

# Named code sets the workflow reads.
TEST_SET = "Respiratory virus tests"
POSITIVE_RESULT_SET = "Positive test results"
DIAGNOSIS_BROAD_SET = "Respiratory infection diagnosis broad"
DIAGNOSIS_NARROW_SET = "Respiratory infection diagnosis narrow"
VACCINE_PRODUCT_SET = "Respiratory virus vaccine products"
POST_INFECTION_SET = "Post-infection conditions"

VERSION_COLUMNS = ["codeset_id", "concept_set_name", "version", "is_most_recent_version", "archived"]
CUSTOM_SET_COLUMNS = ["concept_id", "concept_name", "custom_set_name", "custom_set_id"]


def is_current(prefix: str = "") -> Column:
    """A code-set version is current when it is the latest and not archived."""
    return F.col(prefix + "is_most_recent_version") & ~F.col(prefix + "archived")


def set_versions(concept_set_members: DataFrame) -> DataFrame:
    """One row per code-set version (``codeset_id``) with its set attributes."""
    return concept_set_members.select(*VERSION_COLUMNS).dropDuplicates(["codeset_id"])


def current_members(concept_set_members: DataFrame, set_names: list[str] | None = None) -> DataFrame:
    """Distinct ``(codeset_id, concept_id, concept_set_name)`` of current versions."""
    rows = concept_set_members.where(is_current())
    if set_names is not None:
        rows = rows.where(F.col("concept_set_name").isin(set_names))
    return rows.select("codeset_id", "concept_id", "concept_set_name").dropDuplicates(["codeset_id", "concept_id"])


def set_concepts(concept_set_members: DataFrame, set_names: list[str]) -> DataFrame:
    """Distinct ``concept_id`` of the current versions of the named sets."""
    return current_members(concept_set_members, set_names).select("concept_id").distinct()


def resolve_bundle_versions(bundle_pins: DataFrame, concept_set_members: DataFrame) -> DataFrame:
    """Resolve each bundle pin to current code-set versions.

    A pin to a current version is kept.  A pin to an existing but outdated
    version moves to every current version whose set name equals the pinned
    version's name (taken from the members table, not from the pin).  Pins to
    unknown ids, and outdated pins whose set has no current version, drop out.
    Output: one row per ``(bundle_name, codeset_id)`` with the resolved
    version's attributes and the tag's bundle id (null for uncurated tags).
    """
    versions = broadcast_if_small(set_versions(concept_set_members))
    pins = bundle_pins.select(F.col("tag_name").alias("bundle_name"), "best_version_id")
    pinned = pins.join(versions, pins.best_version_id == versions.codeset_id, "inner")
    kept = pinned.where(is_current()).select("bundle_name", "codeset_id")
    current = versions.where(is_current()).select(
        F.col("concept_set_name").alias("current_name"), F.col("codeset_id").alias("current_id"))
    moved = (pinned.where(~is_current())
             .join(current, F.col("concept_set_name") == F.col("current_name"), "inner")
             .select("bundle_name", F.col("current_id").alias("codeset_id")))
    tags = bundle_pins.groupBy(F.col("tag_name").alias("bundle_name")).agg(F.max("bundle_id").alias("bundle_id"))
    return (kept.unionByName(moved).distinct()
            .join(versions, "codeset_id", "inner")
            .join(tags, "bundle_name", "left")
            .select("bundle_name", "codeset_id", "concept_set_name", "version",
                    "is_most_recent_version", "archived", "bundle_id"))


def current_set_members(concept_set_members: DataFrame, bundle_pins: DataFrame) -> DataFrame:
    """Members of current versions with bundle tags and a member count.

    ``member_count`` is counted per version before bundles are attached, so a
    set in *k* bundles reports its own size, not *k* times it.
    """
    members = (concept_set_members.where(is_current())
               .dropDuplicates(["codeset_id", "concept_id"])
               .select("codeset_id", "concept_id", "concept_set_name", "version", "concept_name"))
    counts = members.groupBy("codeset_id").agg(F.count_distinct("concept_id").alias("member_count"))
    bundles = resolve_bundle_versions(bundle_pins, concept_set_members).select("codeset_id", "bundle_name", "bundle_id")
    return (members.join(counts, "codeset_id", "left")
            .join(broadcast_if_small(bundles), "codeset_id", "left")
            .select("codeset_id", "concept_id", "concept_set_name", "version", "concept_name",
                    "bundle_name", "bundle_id", "member_count"))


# ---------------------------------------------------------------------------
# Custom concept sets
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class FromSet:
    """Members of an existing named code set, every version."""
    set_id: str
    set_name: str
    existing_set_name: str


@dataclass(frozen=True)
class FromList:
    """Vocabulary rows whose exact name (or id) is listed."""
    set_id: str
    set_name: str
    names: tuple[str, ...] = ()
    ids: tuple[int, ...] = ()


@dataclass(frozen=True)
class FromPattern:
    """Vocabulary rows whose name matches: ``contains``, ``startswith`` or ``rlike``.

    ``contains`` and ``startswith`` are case-sensitive; ``rlike`` ignores case
    unless ``ignore_case`` is false.
    """
    set_id: str
    set_name: str
    kind: str
    pattern: str
    ignore_case: bool = True


@dataclass(frozen=True)
class DomainFilter:
    """Keep rows of ``set_id`` added so far whose vocabulary domain passes."""
    set_id: str
    includes: tuple[str, ...] | None = None
    excludes: tuple[str, ...] | None = None


def concept_set_from_set(concept_set_members: DataFrame, existing_set_name: str, set_name: str,
                         set_id: str) -> DataFrame:
    """New set from every version's members of a named set, with the member rows' own names."""
    return (concept_set_members.where(F.col("concept_set_name") == existing_set_name)
            .select("concept_id", "concept_name").distinct()
            .withColumns({"custom_set_name": F.lit(set_name), "custom_set_id": F.lit(set_id)}))


def _name_match(rule) -> Column:
    name = F.col("concept_name")
    if isinstance(rule, FromList):
        cond = F.lit(False)
        if rule.names:
            cond = cond | name.isin(list(rule.names))
        if rule.ids:
            cond = cond | F.col("concept_id").isin(list(rule.ids))
        return cond
    if rule.kind == "contains":
        return name.contains(rule.pattern)
    if rule.kind == "startswith":
        return name.startswith(rule.pattern)
    if rule.kind == "rlike":
        return name.rlike(("(?i)" if rule.ignore_case else "") + rule.pattern)
    raise ValueError(f"unknown pattern kind: {rule.kind}")


def concept_sets_from_vocabulary(concept: DataFrame, rules: list) -> DataFrame:
    """Apply list and pattern rules in one scan of the vocabulary.

    Each row gets the array of set ids whose rule matches; exploding it gives
    one row per (concept, set).  A null name matches no rule.
    """
    if not rules:
        return concept.sparkSession.createDataFrame([], "concept_id bigint, concept_name string, "
                                                        "custom_set_name string, custom_set_id string")
    tags = F.array(*[F.when(F.coalesce(_name_match(r), F.lit(False)), F.struct(
        F.lit(r.set_id).alias("custom_set_id"), F.lit(r.set_name).alias("custom_set_name"))) for r in rules])
    return (concept.select("concept_id", "concept_name", F.explode(F.array_compact(tags)).alias("tag"))
            .select("concept_id", "concept_name", "tag.custom_set_name", "tag.custom_set_id")
            .distinct())


def concept_set_from_list(concept: DataFrame, set_name: str, set_id: str, names: list[str] | None = None,
                          ids: list[int] | None = None) -> DataFrame:
    return concept_sets_from_vocabulary(concept, [FromList(set_id, set_name, tuple(names or ()), tuple(ids or ()))])


def concept_set_from_pattern(concept: DataFrame, rules: list[FromPattern]) -> DataFrame:
    return concept_sets_from_vocabulary(concept, rules)


def concept_set_domain_filter(custom_set: DataFrame, concept: DataFrame, includes: list[str] | None = None,
                              excludes: list[str] | None = None) -> DataFrame:
    """Keep rows whose vocabulary domain is included / not excluded.

    The domain is looked up by ``concept_id``; a null or unknown domain fails
    both tests.  Kept rows are returned unchanged.
    """
    domains = broadcast_if_small(concept.select("concept_id", F.col("domain_id").alias("_domain")))
    joined = custom_set.join(domains, "concept_id", "left")
    cond = F.col("_domain").isNotNull()
    if includes is not None:
        cond = cond & F.col("_domain").isin(list(includes))
    if excludes is not None:
        cond = cond & ~F.col("_domain").isin(list(excludes))
    return joined.where(cond).select(*custom_set.columns)


#: Default custom sets: post-infection members, hospital visits, name patterns
#: for surgery, chronic conditions and virus tests, and office visits.
DEFAULT_CUSTOM_SET_RULES = (
    FromSet("x001", "post infection", POST_INFECTION_SET),
    FromList("x002", "hospital visit", names=("Inpatient Visit", "Emergency Room Visit",
                                             "Emergency Room and Inpatient Visit")),
    FromPattern("x003", "surgical removal", "contains", "ectomy"),
    FromPattern("x004", "chronic", "startswith", "Chronic "),
    FromPattern("x005", "virus test", "rlike", "virus.*(rna|antigen)"),
    DomainFilter("x004", includes=("Condition",)),
    FromList("x006", "hospital or office visit", names=("Office Visit",)),
)


def custom_concept_sets(concept_set_members: DataFrame, concept: DataFrame,
                        rules: tuple = DEFAULT_CUSTOM_SET_RULES) -> DataFrame:
    """Compose custom sets from ordered rules into one de-duplicated table.

    Vocabulary rules between two domain filters are evaluated in one scan.  A
    domain filter applies to the rows of its set added before it; rules added
    after it are untouched.
    """
    parts: list[DataFrame] = []
    pending: list = []

    def flush():
        if pending:
            parts.append(concept_sets_from_vocabulary(concept, list(pending)))
            pending.clear()

    for rule in rules:
        if isinstance(rule, FromSet):
            flush()
            parts.append(concept_set_from_set(concept_set_members, rule.existing_set_name, rule.set_name,
                                              rule.set_id))
        elif isinstance(rule, (FromList, FromPattern)):
            pending.append(rule)
        elif isinstance(rule, DomainFilter):
            flush()
            so_far = reduce(DataFrame.unionByName, parts)
            in_set = F.col("custom_set_id") == rule.set_id
            filtered = concept_set_domain_filter(so_far.where(in_set), concept, rule.includes, rule.excludes)
            parts = [so_far.where(~in_set), filtered]
        else:
            raise TypeError(f"unknown rule: {rule!r}")
    flush()
    return reduce(DataFrame.unionByName, [p.select(*CUSTOM_SET_COLUMNS) for p in parts]).distinct()


# ---------------------------------------------------------------------------
# Concept -> feature dictionary
# ---------------------------------------------------------------------------

#: Sets whose current versions become set features (``s<codeset_id>``).
DEFAULT_FEATURE_SETS = (DIAGNOSIS_BROAD_SET, VACCINE_PRODUCT_SET)
#: Set-name prefix of curated sets that become features (``A:`` names).
DEFAULT_FEATURE_SET_PREFIX = "[TAG]"


def concept_feature_map(screened: DataFrame, set_members: DataFrame, custom_sets: DataFrame,
                        concept_set_members: DataFrame,
                        concept_set: str = POST_INFECTION_SET,
                        feature_sets: tuple[str, ...] = DEFAULT_FEATURE_SETS,
                        set_prefix: str = DEFAULT_FEATURE_SET_PREFIX) -> DataFrame:
    """Map each screened concept to its features from five sources.

    * chosen concepts (members of ``concept_set``): ``c<concept_id>``, ``C: <name>``
    * chosen sets: ``s<codeset_id>``, ``S: <set name>``
    * curated sets named ``<prefix> <name>``: ``s<codeset_id>``, ``A: <name>``
    * bundles: ``<bundle_id>``, ``B: <bundle name>``
    * custom sets: ``<custom_set_id>``, ``X: <custom set name>``

    ``screened`` carries ``concept_id, concept_name, domain_id`` (the concepts
    seen in training).  One row per (concept_id, feature_id); a screened
    concept without any feature keeps one row with null feature columns.
    """
    concepts = screened.select("concept_id", "concept_name", "domain_id")
    chosen = set_concepts(concept_set_members, [concept_set])
    by_concept = (concepts.join(F.broadcast(chosen), "concept_id", "left_semi")
                  .select("concept_id",
                          F.format_string("c%d", "concept_id").alias("feature_id"),
                          F.concat(F.lit("C: "), F.col("concept_name")).alias("feature_name"),
                          F.lit("concept_id").alias("feature_source")))
    members = set_members.select("concept_id", "codeset_id", "concept_set_name", "bundle_id", "bundle_name")
    by_set = (members.where(F.col("concept_set_name").isin(list(feature_sets)))
              .select("concept_id", F.format_string("s%d", "codeset_id").alias("feature_id"),
                      F.concat(F.lit("S: "), F.col("concept_set_name")).alias("feature_name"),
                      F.lit("codeset_id").alias("feature_source")))
    prefix_pattern = "^" + _regex_escape(set_prefix) + r"\s+(.*)$"
    by_prefix = (members.where(F.col("concept_set_name").startswith(set_prefix + " "))
                 .select("concept_id", F.format_string("s%d", "codeset_id").alias("feature_id"),
                         F.concat(F.lit("A: "), F.regexp_extract("concept_set_name", prefix_pattern, 1))
                         .alias("feature_name"),
                         F.lit("codeset_id").alias("feature_source")))
    by_bundle = (members.where(F.col("bundle_id").isNotNull())
                 .select("concept_id", F.col("bundle_id").alias("feature_id"),
                         F.concat(F.lit("B: "), F.col("bundle_name")).alias("feature_name"),
                         F.lit("bundle_id").alias("feature_source")))
    by_custom = custom_sets.select("concept_id", F.col("custom_set_id").alias("feature_id"),
                                   F.concat(F.lit("X: "), F.col("custom_set_name")).alias("feature_name"),
                                   F.lit("custom_set_id").alias("feature_source"))
    features = (reduce(DataFrame.unionByName, [by_concept, by_set, by_prefix, by_bundle, by_custom])
                .groupBy("concept_id", "feature_id")
                .agg(F.min("feature_name").alias("feature_name"), F.min("feature_source").alias("feature_source")))
    return (concepts.join(features, "concept_id", "left")
            .select("concept_id", "concept_name", "domain_id", "feature_id", "feature_name", "feature_source"))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)

"""Jobs for per-person risk timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.jobs import sqlparts as Q
from cohortlab.jobs.modeling import ConceptModel
from cohortlab.operators import matrix as X
from cohortlab.operators import models as M
from cohortlab.operators import temporal as T
from cohortlab.operators import timeline as L
from cohortlab.plans.prepare import SPLITS, PreparedTables

_ORDER = Q.TAGGED + ",\n" + Q.LABS + """,
tl_rows AS (
  SELECT DISTINCT person_id, 'event' AS source, date, concept_id, NULL::VARCHAR AS measurement_id, covid_index
  FROM tagged WHERE feature_id IS NOT NULL AND covid_index IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT person_id, 'lab', measurement_date, measurement_concept_id, measurement_id, covid_index FROM labs
  WHERE covid_index IS NOT NULL AND measurement_date IS NOT NULL AND measurement_concept_id IS NOT NULL),
tl_order AS (
  SELECT person_id,
         row_number() OVER (PARTITION BY person_id ORDER BY date, source, concept_id, measurement_id NULLS FIRST)::INT
           AS seq,
         source, date, date_diff('day', covid_index, date)::INT AS covid_days, concept_id, measurement_id
  FROM tl_rows)"""

#: Tagged events and labs of cohort persons in one numbered sequence.
TIMELINE_ORDER_SQL = "WITH " + _ORDER + " SELECT * FROM tl_order"
#: Feature window counts as of each snapshot day.
TIMELINE_SNAPSHOTS_SQL = "WITH " + _ORDER + """,
snaps AS (
  SELECT DISTINCT person_id, date AS snapshot_date FROM tl_order WHERE covid_days >= -7
  UNION SELECT person_id, max(date) FROM tl_order WHERE covid_days < -7 GROUP BY person_id),
fd AS (SELECT DISTINCT person_id, feature_id, date, covid_days FROM tagged
       WHERE feature_id IS NOT NULL AND date IS NOT NULL)
SELECT s.person_id, s.snapshot_date, f.feature_id, count(*) AS total,
       count(*) FILTER (WHERE f.covid_days < -7) AS before,
       count(*) FILTER (WHERE f.covid_days BETWEEN -7 AND 7) AS during,
       count(*) FILTER (WHERE f.covid_days > 7 AND f.covid_days <= 28) AS after,
       count(*) FILTER (WHERE f.covid_days >= -7 AND f.covid_days < 0) AS b1w,
       count(*) FILTER (WHERE f.covid_days BETWEEN 0 AND 7) AS a1w
FROM snaps s JOIN fd f ON f.person_id = s.person_id AND f.date <= s.snapshot_date
GROUP BY s.person_id, s.snapshot_date, f.feature_id"""


def _ordered(prepared: PreparedTables) -> DataFrame:
    return L.timeline_order(prepared.tagged_events, prepared.lab_histories)


def timeline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort person's tagged events and lab results in one numbered sequence."""
    return _ordered(PreparedTables(spark, data_dir))


def timeline_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten labs and twenty events per person from day -7 on, as knockout candidates."""
    return L.sample_events(_ordered(PreparedTables(spark, data_dir)))


def timeline_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-window counts per feature as of each snapshot day; the snapshots are written with the profiles to score."""
    prepared = PreparedTables(spark, data_dir)
    return L.snapshot_features(prepared.tagged_events, snapshot_profiles(prepared).select("person_id", "snapshot_date")).select(
        "person_id", "snapshot_date", "feature_id", *L.SNAPSHOT_COUNTS)


def snapshot_profiles(prepared: PreparedTables) -> DataFrame:
    """Every snapshot of the cohort with its person's profile, written once. Its days need no numbered timeline."""
    def build():
        profiles = [prepared.profile(split) for split in SPLITS]
        events = prepared.tagged_events.where(F.col("feature_id").isNotNull() & F.col("date").isNotNull())
        days = events.select("person_id", "date", "covid_days").unionByName(prepared.lab_days)
        return L.with_latest(L.snapshot_dates(days)).join(profiles[0].unionByName(profiles[1]), "person_id")
    return prepared.ws.table("snapshot_profiles", build)


class Timelines:
    """Snapshot matrices of the whole cohort scored by the full and the cutoff model."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.cm = ConceptModel(spark, data_dir)
        self.prep = self.cm.prep

    def snapshot_matrix(self) -> DataFrame:
        def build():
            snaps = snapshot_profiles(self.prep)
            ids = self.cm.feature_ids
            rows = L.snapshot_numbers(self.prep.tagged_events, snaps, ids)
            return X.unpack(rows, snaps.columns, {name: i for i, name in enumerate(X.event_columns(ids))})
        return self.cm.ws.table("snapshot_matrix", build)

    def scores(self) -> DataFrame:
        def build():
            m = self.snapshot_matrix()
            keys = ("person_id", "snapshot_date", "snapshot_days")
            both = M.score_by_all({"full_score": self.cm.model(), "cutoff_score": self.cm.model(cutoff=True)}, m, keys)
            return both.select("person_id", "snapshot_date", F.col("snapshot_days").alias("covid_days"),
                               "full_score", "cutoff_score",
                               L.blend_scores(F.col("full_score"), F.col("cutoff_score"), F.col("snapshot_days"))
                               .alias("blended"))
        return self.cm.ws.table("timeline_scores", build)


    def sample(self) -> DataFrame:
        return self.cm.ws.table("event_sample", lambda: L.sample_events(_ordered(self.prep)))

    def knockouts(self) -> DataFrame:
        return self.cm.ws.table("knockouts", lambda: L.knockouts(self.prep.tagged_events, self.prep.lab_histories, self.sample()))

    def knockout_scores(self) -> DataFrame:
        """Each sampled event with the final score of its person, and the same score of the history without it.

        Only scenarios that change a column of a model are scored: their person's latest snapshot with the changed
        columns put in its place. All others keep the final score.
        """
        def build():
            keys = ("person_id", "seq")
            last = Window.partitionBy("person_id").orderBy(F.desc("snapshot_date"))
            final = (self.scores().withColumn("_r", F.row_number().over(last)).where("_r = 1")
                     .select("person_id", "snapshot_date", F.col("covid_days").alias("_days"), F.col("blended").alias("final_score")))
            # one row per person is taken from the matrix where it lies, before anything is joined
            matrix = self.snapshot_matrix().where("is_latest").drop("is_latest")
            entries = self.knockouts().where(F.col("name").isin(X.event_columns(self.cm.feature_ids)))
            changed = entries.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("_new"))
            rows = matrix.join(final, ["person_id", "snapshot_date"]).join(changed, "person_id")
            names = set(X.event_columns(self.cm.feature_ids))
            scenario = rows.selectExpr("seq", "_days", *[
                f"coalesce(_new['{c}'], {T.quoted(c)}) AS {T.quoted(c)}" if c in names else T.quoted(c) for c in matrix.columns])
            both = M.score_by_all({"_full": self.cm.model(), "_cut": self.cm.model(cutoff=True)}, scenario, (*keys, "_days"))
            scored = both.select(*keys, L.blend_scores(F.col("_full"), F.col("_cut"), F.col("_days")).alias("_score"))
            return (self.sample().join(final.select("person_id", "final_score"), "person_id").join(scored, list(keys), "left")
                    .withColumn("knockout_score", F.coalesce("_score", "final_score"))
                    .select(*L.ORDER_COLUMNS, "final_score", "knockout_score", (F.col("final_score") - F.col("knockout_score")).alias("impact")))
        return self.cm.ws.table("knockout_scores", build)


def timeline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot scored by the full and cutoff models, blended by days since index."""
    return Timelines(spark, data_dir).scores()


def timeline_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily risk curve from day -7 to day 28 per cohort person with snapshots."""
    return L.daily_risk(Timelines(spark, data_dir).scores())


def timeline_knockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature that changes when one sampled event or lab result is taken out of a person's history."""
    return Timelines(spark, data_dir).knockouts()


def timeline_knockouts_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final risk score of each sampled event's person with and without that event."""
    return Timelines(spark, data_dir).knockout_scores()


def timeline_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, day and source, the events whose removal moves the final score most."""
    t = Timelines(spark, data_dir)
    concepts = t.prep.pipeline["concept"].select("concept_id", "concept_name", "domain_id")
    named = t.knockout_scores().join(concepts, "concept_id", "left")
    return L.event_impact(named, F.coalesce(F.col("domain_id") == "Visit", F.lit(False)))

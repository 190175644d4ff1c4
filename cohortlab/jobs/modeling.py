"""Jobs for classifiers, evaluation, importance and feature selection.

The single-model jobs use one matrix: the person profile plus every event
feature of chosen concepts (feature source ``concept_id``), zero-filled.
Matrices and the fitted model are written stages, so the fold loops read
prepared columns instead of recomputing the event pipeline.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import sqlparts as Q
from cohortlab.functions.joins import left_join_all
from cohortlab.operators import doses as D
from cohortlab.operators import matrix as X
from cohortlab.operators import models as M
from cohortlab.operators import selection as S
from cohortlab.operators.events import before_cutoff, cohort_lab_tests
from cohortlab.operators.profile import DEMOGRAPHIC_COLUMNS
from cohortlab.plans import train as R
from cohortlab.plans.prepare import PreparedTables
from cohortlab.plans.workspace import Workspace

#: Training persons labelled for three horizons.
HORIZON_LABELS_SQL = """SELECT person_id, time_to_pasc, (time_to_pasc IS NOT NULL)::INT AS pasc,
  (time_to_pasc IS NOT NULL AND time_to_pasc <= 92)::INT AS pasc_3month,
  (time_to_pasc IS NOT NULL AND time_to_pasc <= 183)::INT AS pasc_6month
  FROM cohort WHERE split = 'train'"""

_STAND_IN = ("WITH " + Q.COMPLETENESS + """,
stand_in AS (
  SELECT c.person_id, (c.time_to_pasc IS NOT NULL)::INT AS pasc,
         coalesce(p.completeness_score, 0) / 0.975 AS score
  FROM cohort c LEFT JOIN completeness p ON p.person_id = c.person_id WHERE c.split = 'train')""")
#: Threshold metrics of the completeness stand-in score.
CLASSIFICATION_METRICS_SQL = _STAND_IN + """,
cm AS (SELECT count(*) FILTER (WHERE score > 0.5 AND pasc = 1)::DOUBLE AS tp,
              count(*) FILTER (WHERE score > 0.5 AND pasc = 0)::DOUBLE AS fp,
              count(*) FILTER (WHERE score <= 0.5 AND pasc = 0)::DOUBLE AS tn,
              count(*) FILTER (WHERE score <= 0.5 AND pasc = 1)::DOUBLE AS fn FROM stand_in)
SELECT round(CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 7) AS accuracy,
       round(CASE WHEN tp + fp + tn + fn = 0 THEN 0
                  ELSE (tp + tn) / (tp + fp + tn + fn) - greatest(tp + fn, tn + fp) / (tp + fp + tn + fn) END, 7) AS gain,
       round(CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0
                  ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END, 7) AS mcc,
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 7) AS precision,
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 7) AS recall,
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 7) AS f1
FROM cm"""
#: Exact ROC area of the completeness stand-in score (pairs, ties half).
ROC_AUC_SQL = _STAND_IN + """
SELECT CASE WHEN np = 0 OR nn = 0 THEN NULL ELSE u / (np::DOUBLE * nn) END AS auroc, np AS n_pos, nn AS n_neg
FROM (SELECT (SELECT count(*) FROM stand_in WHERE pasc = 1) AS np, (SELECT count(*) FROM stand_in WHERE pasc = 0) AS nn,
             (SELECT coalesce(sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END), 0)
              FROM stand_in p JOIN stand_in n ON p.pasc = 1 AND n.pasc = 0) AS u)"""

FIT_SEED = 0


class ConceptModel:
    """The concept-feature matrix of one extract and the models fitted on it."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: M.ModelSpec = M.ModelSpec(seed=FIT_SEED)):
        self.spark = spark
        self.prep = PreparedTables(spark, data_dir)
        self.ws = Workspace.for_input(spark, "concept_model", data_dir, spec.model, spec.seed)
        self.spec = spec

    @cached_property
    def feature_ids(self) -> list[str]:
        return self.ws.json("feature_ids", lambda: X.all_feature_ids(self.prep.feature_map, "concept_id"))

    def early_profile(self, split: str) -> DataFrame:
        """Demographics and doses before the cutoff: visits, episodes and observation periods reach past it."""
        p = self.prep.pipeline
        doses = D.doses_to_index(D.dose_series(D.doses_before(p.doses_spaced, p["cohort"])), p["cohort"], p["person"])
        labels = self.prep.profile(split).select("person_id", "time_to_pasc", "pasc")
        columns = [*DEMOGRAPHIC_COLUMNS, "vaccine_txn", "vax_time_to_covid"]
        return left_join_all(labels, [p.demographics.select("person_id", *DEMOGRAPHIC_COLUMNS), doses],
                             "person_id").fillna(0, subset=columns)

    def matrix(self, split: str, cutoff: bool = False) -> DataFrame:
        def build():
            tagged = self.prep.dealt_events(split)
            if cutoff:
                tagged = before_cutoff(tagged)
                profile = self.early_profile(split).join(tagged.select("person_id"), "person_id", "left_semi")
            else:
                profile = self.prep.profile(split)
            # this matrix has no lab columns, so the lab log is named but not written
            return X.feature_matrix(profile, tagged, self.prep.pipeline.labs, self.feature_ids, [], [])
        return self.ws.table(f"matrix_{split}" + ("_cutoff" if cutoff else ""), build)

    @property
    def columns(self) -> list[str]:
        return X.model_columns(self.matrix("train"))

    def model(self, cutoff: bool = False) -> PipelineModel:
        return self.ws.model("model_cutoff" if cutoff else "model", lambda: M.fit_classifier(
            self.matrix("train", cutoff), X.model_columns(self.matrix("train", cutoff)), "pasc", self.spec))

    @cached_property
    def folds(self) -> DataFrame:
        labelled = self.matrix("train").select("person_id", F.col("pasc").cast("int").alias("pasc"))
        return M.stratified_folds(labelled, 5, self.spec.seed)

    @cached_property
    def cv(self) -> M.CrossValidation:
        return M.cross_validate(self.matrix("train"), self.columns, self.folds, self.spec)

    def oof(self) -> DataFrame:
        return self.ws.table("oof", lambda: self.cv.predictions)

    def importance(self) -> DataFrame:
        return self.ws.table("importance", lambda: M.feature_importance(self.cv))

    def lineage(self) -> DataFrame:
        tests = cohort_lab_tests(self.prep.pipeline["measurement"], self.prep.pipeline["cohort"])
        lab_names = tests.select(F.concat(F.col("measurement_concept_id").cast("string"), F.lit("_n_bc"))
                                  .alias("feature"))
        names = S.column_names(self.spark, self.columns).unionByName(lab_names)
        return S.feature_lineage(names, self.prep.feature_map, self.prep.pipeline["concept"])


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training persons labelled at any time, within 92 and within 183 days."""
    return M.horizon_labels(PreparedTables(spark, data_dir).pipeline["cohort"])


def person_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable 80/20 split of training persons by a hash of the person id."""
    cohort = PreparedTables(spark, data_dir).pipeline["cohort"]
    return M.hash_split(cohort.where(F.col("split") == "train").select("person_id"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded, label-balanced folds of training persons."""
    labels = horizon_labels(spark, data_dir).select("person_id", "pasc")
    return M.stratified_folds(labels, 5, 0)


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = PreparedTables(spark, data_dir)
    labels = horizon_labels(spark, data_dir).select("person_id", "pasc")
    comp = prep.pipeline.completeness.select("person_id", (F.col("completeness_score") / 0.975).alias("score"))
    return labels.join(comp, "person_id", "left").fillna(0.0, subset=["score"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics of the record-completeness stand-in score against the label."""
    return M.classification_metrics(_stand_in_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the record-completeness stand-in score."""
    return M.roc_auc(_stand_in_scores(spark, data_dir))


def classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training matrix; return each training person's probability."""
    cm = ConceptModel(spark, data_dir)
    train = cm.matrix("train")
    scored = M.score(cm.model(), train)
    return (train.select("person_id", F.col("pasc").cast("int").alias("pasc"))
            .join(scored.select("person_id", "probability"), "person_id", "inner"))


def classifier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hold-out persons with the fitted classifier."""
    cm = ConceptModel(spark, data_dir)
    return M.score(cm.model(), cm.matrix("holdout"))


def align_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out matrix projected onto the model's training columns, in order, without labels."""
    cm = ConceptModel(spark, data_dir)
    return M.align_columns(cm.matrix("holdout"), M.training_columns(cm.model()))


def cross_validate(spark: SparkSession, data_dir: str, log=print) -> DataFrame:
    """Out-of-fold scores of five stratified folds; logs the metrics of all rows pooled."""
    cm = ConceptModel(spark, data_dir)
    pooled = cm.ws.table("oof_metrics", lambda: cross_validate_metrics(cm.oof())).first().asDict()
    log("cross-validation: " + ", ".join(f"{name} {value}" for name, value in pooled.items()))
    return cm.oof()


def cross_validate_metrics(oof: DataFrame) -> DataFrame:
    """Pooled threshold metrics and ROC area of out-of-fold scores."""
    scored = oof.select("pasc", F.col("oof_score").alias("score")).withColumn("_all", F.lit(1))
    return (M.classification_metrics(scored, by=["_all"])
            .join(M.roc_auc(scored, by=["_all"]), "_all").drop("_all"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by mean importance over the fold models."""
    return ConceptModel(spark, data_dir).importance()


def feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature or lab test behind each matrix column name."""
    return ConceptModel(spark, data_dir).lineage()


def importance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance summed per feature, lab test or site group."""
    cm = ConceptModel(spark, data_dir)
    return S.importance_by_group(cm.importance(), cm.lineage())


def importance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance summed per category."""
    cm = ConceptModel(spark, data_dir)
    lineage = cm.lineage()
    return S.importance_by_category(S.importance_by_group(cm.importance(), lineage), lineage)


def feature_select_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per group, then fill to 80 columns by importance; writes the training matrix of these columns."""
    cm = ConceptModel(spark, data_dir)
    selection = cm.ws.table("selection", lambda: S.select_grouped(cm.importance(), cm.lineage(), 80))
    cm.ws.table("matrix_selected", lambda: M.align_columns(
        cm.matrix("train"), S.selected_columns(selection), X.KEY_COLUMNS))
    return selection


def feature_select_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rounds of rank-select-rerank (96, then 80 columns) and the final ranking; saves the chosen columns."""
    cm = ConceptModel(spark, data_dir)

    def build():
        importance, chosen, _ = S.select_in_rounds(cm.matrix("train"), cm.columns, cm.folds, cm.lineage(), (96, 80),
                                                   cm.spec)
        cm.ws.json("selected_columns", lambda: chosen)
        return importance
    return cm.ws.table("selection_rounds", build)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preset-36 model matrix of every cohort person, both splits."""
    models = R.RiskModels(spark, data_dir)
    return models.matrix("model36", "train").unionByName(models.matrix("model36", "holdout"))


def feature_matrix_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The concept-feature matrix from history more than a week before index; persons
    with no remaining event drop out."""
    cm = ConceptModel(spark, data_dir)
    return cm.matrix("train", cutoff=True).unionByName(cm.matrix("holdout", cutoff=True))


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member scores of the hold-out persons and their blends."""
    scores = R.RiskModels(spark, data_dir).scores("holdout")
    return scores.select("person_id", *R.MEMBERS, "model100", "outcome_likelihoods", "ensemble3")

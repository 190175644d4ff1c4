"""Labels, splits, folds, MLlib classifiers, scoring and evaluation.

Training and scoring share one path: a ``PipelineModel`` whose first stage
gathers the training columns, in order, from a table with one column per
feature or from one with all features in an array, and whose second is a
classifier.  Folds and the ROC area need ranks over all persons; both
rank inside hash or score buckets and add small per-bucket offsets, so no
window ever gathers the whole cohort into one task.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.profile import label

METRIC_DECIMALS = 7
#: Rows of a training table per partition. Trees are grown in many short jobs, so a small table trains in few tasks.
TRAINING_ROWS = 10_000


def horizon_labels(cohort: DataFrame, horizons: tuple[int, ...] = (92, 183)) -> DataFrame:
    """Training persons labelled for the outcome at any time and within each horizon (days)."""
    ttp = F.col("time_to_pasc")
    names = {92: "pasc_3month", 183: "pasc_6month"}
    return (cohort.where(F.col("split") == "train")
            .select("person_id", "time_to_pasc", label(ttp).alias("pasc"),
                    *[F.when(ttp.isNotNull() & (ttp <= h), 1).otherwise(0).alias(names.get(h, f"pasc_{h}d"))
                      for h in horizons]))


def hash_bucket(key: str | Column, buckets: int = 100) -> Column:
    """Stable bucket of a key: Spark's 32-bit Murmur3 (seed 42), taken modulo ``buckets``."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.hash(c.cast("string")), F.lit(buckets)).cast("int")


def hash_split(persons: DataFrame, train_percent: int = 80, key: str = "person_id") -> DataFrame:
    """Stable person-level split: train when the hash bucket is below ``train_percent``."""
    return persons.select(key, hash_bucket(key).alias("bucket")).withColumn(
        "is_train", F.col("bucket") < train_percent)


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 0, label_col: str = "pasc",
                     key: str = "person_id", buckets: int = 64) -> DataFrame:
    """Seeded, shuffled, label-balanced folds.

    Persons are shuffled by a seeded 64-bit hash of their key.  Within each
    label, a person's position is its rank inside its hash bucket plus the
    sizes of the lower buckets; ``fold = position mod k``, so fold sizes per
    label differ by at most one.  Nothing depends on row order or partitions.
    """
    shuffled = labelled.select(key, label_col, F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("_h"))
    shuffled = shuffled.withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    ranked = shuffled.withColumn("_r", F.row_number().over(
        Window.partitionBy(label_col, "_b").orderBy("_h", key)) - 1)
    sizes = shuffled.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranked.join(F.broadcast(offsets.select(label_col, "_b", "_off")), [label_col, "_b"], "inner")
            .select(key, label_col, F.pmod(F.col("_off") + F.col("_r"), F.lit(k)).cast("int").alias("fold")))


# ---------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class ModelSpec:
    """A classifier chosen by name, with its seed, class weights and parameters."""
    model: str = "boosted trees"
    seed: int = 0
    class_weight: str | dict | None = None
    params: dict = field(default_factory=dict)

    def with_seed(self, seed: int) -> "ModelSpec":
        return replace(self, seed=seed)


DEFAULT_PARAMS = {
    "boosted trees": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1},
    "random forest": {"numTrees": 50, "maxDepth": 6},
    "logistic": {"maxIter": 50, "regParam": 0.01},
}


def _estimator(spec: ModelSpec, label_col: str, weight_col: str | None):
    params = dict(DEFAULT_PARAMS.get(spec.model, {}))
    params.update(spec.params)
    common = {"featuresCol": "features", "labelCol": label_col}
    if spec.model == "boosted trees":
        est = GBTClassifier(seed=spec.seed, **common, **params)
    elif spec.model == "random forest":
        est = RandomForestClassifier(seed=spec.seed, **common, **params)
    elif spec.model == "logistic":
        est = LogisticRegression(**common, **params)
    else:
        raise ValueError(f"unknown model: {spec.model}")
    if weight_col:
        est = est.setWeightCol(weight_col)
    return est


def _with_weights(df: DataFrame, spec: ModelSpec, label_col: str) -> tuple[DataFrame, str | None]:
    if spec.class_weight is None:
        return df, None
    if spec.class_weight == "balanced":
        counts = df.groupBy(label_col).count().collect()
        total = sum(r["count"] for r in counts)
        weights = {r[label_col]: total / (len(counts) * r["count"]) for r in counts}
    else:
        weights = dict(spec.class_weight)
    expr = F.lit(1.0)
    for value, w in weights.items():
        expr = F.when(F.col(label_col) == value, F.lit(float(w))).otherwise(expr)
    return df.withColumn("_weight", expr), "_weight"


def _vectors(matrix: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return matrix.select(*keep, array_to_vector("numbers").alias("packed"))


def _assembled(matrix: DataFrame, feature_cols: list[str], label_col: str, spec: ModelSpec,
               keep: tuple[str, ...] = (), packed: list[str] | None = None,
               ) -> tuple[VectorAssembler | VectorSlicer, DataFrame, DataFrame, str | None]:
    """The stage that gathers the columns, the labelled rows as vectors in as few partitions as they fill, and the same
    rows as they are held in memory.

    The rows are held before they are put together: else one task would run the joins and sorts of many partitions.
    """
    data, weight_col = _with_weights(matrix.where(F.col(label_col).isNotNull()), spec, label_col)
    if packed is None:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")
    else:
        places = {c: i for i, c in enumerate(packed)}
        assembler = VectorSlicer(inputCol="packed", outputCol="features", indices=[places[c] for c in feature_cols])
        data = _vectors(data, (*keep, label_col, *([weight_col] if weight_col else [])))
    rows = assembler.transform(data.withColumn(label_col, F.col(label_col).cast("double")))
    rows = rows.select(*keep, label_col, "features", *([weight_col] if weight_col else []))
    held = rows.persist()
    return assembler, held.coalesce(max(1, math.ceil(held.count() / TRAINING_ROWS))), held, weight_col


def fit_classifier(train: DataFrame, feature_cols: list[str], label_col: str = "pasc",
                   spec: ModelSpec = ModelSpec(), packed: list[str] | None = None) -> PipelineModel:
    """Fit a classifier on the columns, in their order.

    ``packed`` names the places of the array ``numbers``, where ``train`` has one instead of columns.
    """
    assembler, rows, held, weight_col = _assembled(train, feature_cols, label_col, spec, packed=packed)
    model = PipelineModel(stages=[assembler, _estimator(spec, label_col, weight_col).fit(rows)])
    held.unpersist()
    return model


def training_columns(model: PipelineModel) -> list[str]:
    """The input columns, in training order, of a model fitted on a table with one column per feature."""
    return list(model.stages[0].getInputCols())


def align_columns(matrix: DataFrame, columns: list[str], keys: tuple[str, ...] = ("person_id",),
                  fill: float = 0.0) -> DataFrame:
    """Project a matrix onto training columns in training order; absent columns are ``fill``."""
    present = set(matrix.columns)
    return matrix.select(*keys, *[F.col(c) if c in present else F.lit(fill).alias(c) for c in columns])


def score(model: PipelineModel, matrix: DataFrame, keys: tuple[str, ...] = ("person_id",),
          out: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Positive-class probability and hard label (``probability > threshold``)."""
    in_array = isinstance(model.stages[0], VectorSlicer)
    aligned = _vectors(matrix, keys) if in_array else align_columns(matrix, training_columns(model), keys)
    scored = model.transform(aligned)
    prob = vector_to_array("probability")[1]
    return scored.select(*keys, prob.alias(out), (prob > threshold).cast("int").alias("prediction"))


def score_by_all(models: dict[str, PipelineModel], matrix: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Positive-class probability of every row by each model, as one column per model, in one pass over the matrix.

    The models were fitted on tables with one column per feature; a column that the matrix lacks counts as 0.
    """
    columns = dict.fromkeys(c for model in models.values() for c in training_columns(model))
    rows = align_columns(matrix.withColumn("_keys", F.struct(*keys)), list(columns), ("_keys",))
    for name, model in models.items():
        made = ("features", "rawPrediction", "probability", "prediction")
        rows = model.transform(rows).withColumn(name, vector_to_array("probability")[1]).drop(*made)
    return rows.select("_keys.*", *models)


def fit_many(jobs: list, parallelism: int = 4) -> list:
    """Run independent fits concurrently; each submits its own Spark jobs."""
    if len(jobs) <= 1 or parallelism <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda j: j(), jobs))


# ---------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------

def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(scored: DataFrame, score_col: str = "score", label_col: str = "pasc",
                           threshold: float = 0.5, by: list[str] | None = None) -> DataFrame:
    """Accuracy, gain over the majority class, Matthews correlation, precision, recall, F1.

    Predicted positive when ``score > threshold``.  One confusion-count
    aggregation; a metric with a zero denominator is 0.
    """
    pred = F.col(score_col) > threshold
    y = F.col(label_col) == 1
    by = list(by or [])
    counts = scored.where(F.col(label_col).isNotNull()).groupBy(*by).agg(
        F.count_if(pred & y).cast("double").alias("tp"), F.count_if(pred & ~y).cast("double").alias("fp"),
        F.count_if(~pred & ~y).cast("double").alias("tn"), F.count_if(~pred & y).cast("double").alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    accuracy = _safe_div(tp + tn, n)
    majority = _safe_div(F.greatest(tp + fn, tn + fp), n)
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    f1 = _safe_div(2 * tp, 2 * tp + fp + fn)
    mcc = _safe_div(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
    def r(c: Column) -> Column:
        return F.round(c, METRIC_DECIMALS)

    return counts.select(*by, r(accuracy).alias("accuracy"), r(accuracy - majority).alias("gain"), r(mcc).alias("mcc"),
                         r(precision).alias("precision"), r(recall).alias("recall"), r(f1).alias("f1"))


def roc_auc(scored: DataFrame, score_col: str = "score", label_col: str = "pasc", buckets: int = 1024,
            by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counted half; null when a class is empty.

    Scores are first combined per distinct value.  Each distinct score needs
    the number of negatives below it: scores are bucketed by value (for
    scores in [0, 1]; others fall into the end buckets), ranked inside their
    bucket, and offset by the negatives of lower buckets.
    """
    by = list(by or [])
    y = F.col(label_col)
    per_score = (scored.where(y.isNotNull() & F.col(score_col).isNotNull())
                 .groupBy(*by, F.col(score_col).cast("double").alias("s"))
                 .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    b = F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per_score = per_score.withColumn("_b", b)
    below_in_bucket = F.coalesce(F.sum("neg").over(
        Window.partitionBy(*by, "_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bucket_sizes = per_score.groupBy(*by, "_b").agg(F.sum("neg").alias("_bn"))
    offsets = bucket_sizes.select(*by, "_b", F.coalesce(F.sum("_bn").over(
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = (per_score.withColumn("_below", below_in_bucket)
              .join(F.broadcast(offsets), [*by, "_b"], "inner"))
    total = ranked.groupBy(*by).agg(F.sum(F.col("pos") * (F.col("_off") + F.col("_below") + 0.5 * F.col("neg"))).alias("u"),
                       F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return total.select(
        *by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auroc"),
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))


# ---------------------------------------------------------------------------
# Cross-validation and importance
# ---------------------------------------------------------------------------

@dataclass
class CrossValidation:
    """Out-of-fold predictions and the fold models of one cross-validation."""
    predictions: DataFrame
    models: list
    columns: list[str]


def cross_validate(matrix: DataFrame, feature_cols: list[str], folds: DataFrame, spec: ModelSpec = ModelSpec(),
                   label_col: str = "pasc", k: int = 5, parallelism: int = 5,
                   packed: list[str] | None = None) -> CrossValidation:
    """Fit one model per fold on the other folds and score the held-out fold.

    Every labelled person is scored exactly once.  Metrics are computed by the
    caller on the pooled predictions, not averaged over folds.  ``packed`` is
    that of ``fit_classifier``.
    """
    data = matrix.join(folds.select("person_id", "fold"), "person_id", "inner")
    # All folds read one cached table of assembled rows instead of the wide matrix.
    assembler, rows, held, weight_col = _assembled(data, feature_cols, label_col, spec, ("fold",), packed)
    jobs = [(lambda f=f: _estimator(spec, label_col, weight_col).fit(rows.where(F.col("fold") != f))) for f in range(k)]
    models = [PipelineModel(stages=[assembler, m]) for m in fit_many(jobs, parallelism)]
    held.unpersist()
    oof = _out_of_fold(matrix, models, folds, label_col)
    return CrossValidation(oof, models, list(feature_cols))


def _out_of_fold(matrix: DataFrame, models: list[PipelineModel], folds: DataFrame, label_col: str) -> DataFrame:
    """Every person's score by the model of the own fold.

    All models score a row where it lies, in one pass over the matrix; only the scores are joined to the folds.
    """
    rows = matrix.withColumn("_keys", F.struct("person_id", F.col(label_col).cast("int").alias(label_col)))
    gather = models[0].stages[0]
    rows = (_vectors(rows, ("_keys",)) if isinstance(gather, VectorSlicer) else align_columns(rows, training_columns(models[0]), ("_keys",)))
    rows = gather.transform(rows).select("_keys", "features")
    for f, model in enumerate(models):
        rows = (model.stages[-1].transform(rows).withColumn(f"_score_{f}", vector_to_array("probability")[1])
                .drop("rawPrediction", "probability", "prediction"))
    scores = rows.select("_keys.*", F.array(*[f"_score_{f}" for f in range(len(models))]).alias("_scores"))
    return (scores.join(folds.select("person_id", "fold"), "person_id", "inner").where(F.col("fold") < len(models))
            .select("person_id", "fold", label_col, F.get("_scores", "fold").alias("oof_score")))


def model_importances(model: PipelineModel) -> list[float]:
    """Per-column importance of a fitted model (tree importances or coefficients)."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        return [float(v) for v in est.featureImportances.toArray()]
    return [float(v) for v in est.coefficients.toArray()]


def feature_importance(cv: CrossValidation, top: int = 2000) -> DataFrame:
    """Mean importance over the fold models, ranked by magnitude then name (top ``top``).

    The importances are model attributes (one number per column), so the
    table is built on the driver from bounded lists.
    """
    spark = cv.predictions.sparkSession
    per_model = [model_importances(m) for m in cv.models]
    means = [sum(vals) / len(per_model) for vals in zip(*per_model)]
    rows = list(zip(cv.columns, means))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.abs("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)

"""Churn models on the master RFM persons, with their evaluation tables.

The label (last purchase more than 90 days before the snapshot) is a threshold
on recency, which is also a feature: the near-perfect scores come from that
leakage. ``churn_model_no_recency`` and ``churn_recency_auc`` measure it.

Models are ``pyspark.ml`` pipelines:

* logistic regression on features standardised with training-row statistics,
  L2 penalty equivalent to inverse strength C on the summed loss
  (``regParam = 1 / (C * n_train)``, since Spark minimises the mean loss);
  Spark's scaler uses the sample standard deviation;
* random forest of 100 Gini trees, seed 42, sqrt(features) per split, on raw
  features; Spark grows depth-limited trees with binned splits.

Evaluation (AUC, ROC points, report, confusion matrix) is exact aggregation
over the scored test rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.curves import descending_rank, roc_auc, roc_points as _roc_points
from shoplens.operators.split import stratified_split
from shoplens.session import ensure_checkpoint_dir

PERSON = "customer_unique_id"
LABEL = "churned"
FEATURES = ("recency", "frequency", "monetary", "R", "F", "M")
NO_RECENCY = ("frequency", "monetary", "F", "M")
LR_NAME, RF_NAME = "Logistic Regression", "Random Forest"
CLASS_NAMES = ("Active", "Churned")


def churn_split(persons: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Persons with the six features, the label and a reproducible stratified test flag."""
    split = stratified_split(persons.select(PERSON, *FEATURES, LABEL), PERSON, LABEL, test_fraction, seed)
    return split.select(PERSON, *FEATURES, LABEL, "is_test").checkpoint(eager=True)


def _training_rows(split: DataFrame, features, key: str = PERSON, label: str = LABEL) -> DataFrame:
    return split.filter(~F.col("is_test")).select(
        key, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("label"))


def _feature_rows(df: DataFrame, features, keep, key: str, label: str) -> DataFrame:
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in features], F.col(label), *keep)


def fit_logistic(split: DataFrame, features=FEATURES, max_iter: int = 500, c: float = 1.0) -> PipelineModel:
    """Standardise on training rows only, then fit L2 logistic regression."""
    train = _training_rows(split, features)
    n_train = train.count()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=max_iter, regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                           standardization=False, tol=1e-6),
    ])
    return pipeline.fit(train)


def fit_forest(split: DataFrame, features=FEATURES, trees: int = 100, seed: int = 42,
               max_depth: int = 12, max_bins: int = 64, partitions: int = 32, key: str = PERSON, label: str = LABEL,
               near: tuple[str, ...] = ()) -> PipelineModel:
    """Fit a random forest of Gini trees on the raw training features.

    The forest samples rows by partition and position, so these are fixed: the
    same persons and seed give the same trees. ``key`` must be unique. The sorted
    rows are written once, as the fit reads them again and again. Rows are sorted by
    the features ``near`` first: like rows one after the other take the same way down
    the trees, which is faster where there are many.
    """
    ensure_checkpoint_dir(split.sparkSession)
    train = (_training_rows(split, features, key, label).repartition(partitions, key).sortWithinPartitions(*near, key)
             .drop(key).checkpoint(eager=True))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        RandomForestClassifier(numTrees=trees, seed=seed, impurity="gini", featureSubsetStrategy="sqrt",
                               maxDepth=max_depth, maxBins=max_bins),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, rows: DataFrame, features=FEATURES, keep: tuple[str, ...] = (), key: str = PERSON,
          label: str = LABEL) -> DataFrame:
    """(key, label, probability of class 1, prediction = probability > 0.5), then the columns to keep."""
    scored = model.transform(_feature_rows(rows, features, keep, key, label))
    prob = vector_to_array("probability")[1]
    return scored.select(key, F.col(label).cast("int").alias(label), prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("prediction"), *keep)


def test_scores(model: PipelineModel, split: DataFrame, features=FEATURES) -> DataFrame:
    return score(model, split.filter(F.col("is_test")), features)


@dataclass
class ChurnModels:
    """The split, and both models with their test scores, each fitted when first used."""

    split: DataFrame

    @classmethod
    def of(cls, persons: DataFrame) -> "ChurnModels":
        """Models of scored persons that hold their label."""
        return cls(churn_split(persons))

    @cached_property
    def lr(self) -> PipelineModel:
        return fit_logistic(self.split)

    @cached_property
    def rf(self) -> PipelineModel:
        return fit_forest(self.split)

    @cached_property
    def lr_scores(self) -> DataFrame:
        return test_scores(self.lr, self.split)

    @cached_property
    def rf_scores(self) -> DataFrame:
        return test_scores(self.rf, self.split)

    def both_scores(self) -> DataFrame:
        return (self.lr_scores.withColumn("model", F.lit(LR_NAME))
                .unionByName(self.rf_scores.withColumn("model", F.lit(RF_NAME))))


def model_auc(models: ChurnModels) -> DataFrame:
    """Exact ROC area of each model's test scores."""
    return roc_auc(models.both_scores(), LABEL, "probability", ["model"]).orderBy("model")


def _confusion_wide(scored: DataFrame) -> DataFrame:
    def cell(actual: int, predicted: int):
        return F.count_if((F.col(LABEL) == actual) & (F.col("prediction") == predicted))

    return scored.groupBy("model").agg(cell(0, 0).alias("n00"), cell(0, 1).alias("n01"),
                                       cell(1, 0).alias("n10"), cell(1, 1).alias("n11"))


def confusion_matrix(models: ChurnModels) -> DataFrame:
    """Per model, four (actual, predicted) counts, zeros included."""
    wide = _confusion_wide(models.both_scores())
    return (wide.selectExpr("model", "stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) AS (actual, predicted, n)")
            .select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long"))
            .orderBy("model", "actual", "predicted"))


def classification_report(models: ChurnModels) -> DataFrame:
    """Per model: precision, recall, F1, support per class, accuracy, macro and weighted averages."""
    w = _confusion_wide(models.both_scores())
    n00, n01, n10, n11 = (F.col(c).cast("double") for c in ("n00", "n01", "n10", "n11"))

    def safe(a, b):
        return F.coalesce(a / F.nullif(b, F.lit(0.0)), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(2 * p * r / F.nullif(p + r, F.lit(0.0)), F.lit(0.0))

    p0, r0 = safe(n00, n00 + n10), safe(n00, n00 + n01)
    p1, r1 = safe(n11, n11 + n01), safe(n11, n11 + n10)
    s0, s1 = n00 + n01, n10 + n11
    total = s0 + s1
    acc = safe(n00 + n11, total)
    rows = w.select(
        "model",
        F.struct(F.lit(CLASS_NAMES[0]).alias("class"), p0.alias("precision"), r0.alias("recall"),
                 f1(p0, r0).alias("f1"), s0.alias("support"), F.lit(0).alias("pos")).alias("c0"),
        F.struct(F.lit(CLASS_NAMES[1]).alias("class"), p1.alias("precision"), r1.alias("recall"),
                 f1(p1, r1).alias("f1"), s1.alias("support"), F.lit(1).alias("pos")).alias("c1"),
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), total.alias("support"), F.lit(2).alias("pos")).alias("c2"),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"),
                 total.alias("support"), F.lit(3).alias("pos")).alias("c3"),
        F.struct(F.lit("weighted avg").alias("class"), safe(p0 * s0 + p1 * s1, total).alias("precision"),
                 safe(r0 * s0 + r1 * s1, total).alias("recall"),
                 safe(f1(p0, r0) * s0 + f1(p1, r1) * s1, total).alias("f1"),
                 total.alias("support"), F.lit(4).alias("pos")).alias("c4"))
    long = rows.select("model", F.explode(F.array("c0", "c1", "c2", "c3", "c4")).alias("r")).select("model", "r.*")
    return (long.select("model", "class", "precision", "recall", "f1", F.col("support").cast("long"), "pos")
            .orderBy("model", "pos").drop("pos"))


def roc_points(models: ChurnModels) -> DataFrame:
    """ROC points of both models' test scores and the chance diagonal."""
    parts = []
    for name, scored in ((LR_NAME, models.lr_scores), (RF_NAME, models.rf_scores)):
        parts.append(_roc_points(scored, LABEL, "probability").withColumn("model", F.lit(name)))
    spark = models.split.sparkSession
    chance = spark.createDataFrame([("chance", None, 0.0, 0.0, 0), ("chance", None, 1.0, 1.0, 1)],
                                   "model string, threshold double, fpr double, tpr double, idx long")
    out = parts[0].unionByName(parts[1]).unionByName(chance)
    return out.orderBy("model", "idx").select("model", "threshold", "fpr", "tpr")


def feature_importance(models: ChurnModels, features=FEATURES) -> DataFrame:
    """Normalised Gini importance of each forest feature, ascending."""
    forest = models.rf.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    spark = models.split.sparkSession
    return (spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, importance double")
            .orderBy("importance", "feature"))


def churn_risk_scores(models: ChurnModels, labels: DataFrame) -> DataFrame:
    """Every master person scored by the forest, ranked by churn probability (ties share a rank)."""
    scored = (score(models.rf, models.split, keep=("is_test",)).join(labels.select(PERSON, "segment"), PERSON)
              .select(PERSON, "segment", LABEL, "is_test", F.col("probability").alias("churn_probability")))
    return descending_rank(scored, "churn_probability", PERSON, "risk_rank").orderBy("risk_rank", PERSON)


def churn_model_no_recency(models: ChurnModels) -> DataFrame:
    """Forest without recency and R on the same split: predictive power free of the leakage."""
    forest = fit_forest(models.split, NO_RECENCY)
    return test_scores(forest, models.split, NO_RECENCY)


def churn_recency_auc(labels: DataFrame) -> DataFrame:
    """ROC area of recency alone as the churn score, over all master persons."""
    return roc_auc(labels, LABEL, "recency")

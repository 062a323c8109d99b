"""Technology-or-not classifiers for tender records, trained with MLlib: one that gives
probabilities, and one whose margin triage uses in place of fixed term weights.

Features are hashed term frequencies of the matching-key tokens of the
record's model text: its title, or its context when there is no title.
(Adding the full context as well measured worse on held-out rows: the long
descriptions mix technology and other vocabulary.) Labelled records whose position is a
multiple of five are held out for evaluation and never seen in training.
Logistic regression is deterministic for fixed data, so reruns agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 18
# Every step of the training sums up one number for each of them.
MARGIN_FEATURES = 1 << 15


def features_text(parsed: DataFrame) -> DataFrame:
    key = F.when(F.col("title") != "", F.col("title_key")).otherwise(F.col("context_key"))
    tokens = F.filter(F.split(key, " "), lambda t: t != "")
    return parsed.withColumn("tokens", tokens)


def labelled_examples(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels joined to parsed records on (source, pos); label copies collapse."""
    lab = labels.select("source", "pos", F.col("is_tech").cast("double").alias("label")).distinct()
    return features_text(parsed).join(lab, ["source", "pos"])


def _kept_examples(parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """The examples as a table, since training reads them many times."""
    return materialize(labelled_examples(parsed, labels).select(
        "source", "pos", "title", "title_key", "context_key", "tokens", "label"), "examples")


def is_holdout(col="pos"):
    return F.pmod(F.col(col), F.lit(HOLDOUT_MODULUS)) == 0


def train(examples: DataFrame, reg: float = 0.05, max_iter: int = 100) -> PipelineModel:
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                           elasticNetParam=0.0),
    ])
    return pipeline.fit(examples.where(~is_holdout()))


def score(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """(source, pos, p_tech, predicted) for every parsed record."""
    scored = model.transform(features_text(parsed))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("source", "pos", p.alias("p_tech"),
                         F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"))


def holdout_accuracy(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """One row: held-out examples and the share predicted correctly."""
    held = score(model, examples.where(is_holdout())).join(examples.select("source", "pos", "label"),
                                                            ["source", "pos"])
    return held.agg(F.count(F.lit(1)).alias("holdout_rows"),
                    F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))


def train_tech_classifier(parsed: DataFrame, labels: DataFrame, model_path: str | None = None):
    """Fit, optionally save, and score every record. Returns (scores, accuracy)."""
    examples = _kept_examples(parsed, labels)
    model = train(examples)
    if model_path:
        model.write().save(model_path)
    return score(model, parsed), holdout_accuracy(model, examples)


# ---- the margin model of triage -------------------------------------------------

def train_margin_model(parsed: DataFrame, labels: DataFrame, path: str, reg: float = 0.05) -> tuple[PipelineModel, DataFrame]:
    """Fit a linear support vector machine to the labelled records that are not held
    out, save it at the new folder ``path``, and return the saved model and one row with
    the number of held-out records and the share whose sign of the margin is right."""
    examples = _kept_examples(parsed, labels)
    steps = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=MARGIN_FEATURES, binary=True),
             LinearSVC(featuresCol="features", labelCol="label", regParam=reg, maxIter=40)]
    Pipeline(stages=steps).fit(examples.where(~is_holdout())).write().save(path)
    model = PipelineModel.load(path)
    held = model.transform(examples.where(is_holdout())).select(
        ((vector_to_array("rawPrediction")[1] > 0) == (F.col("label") == 1)).cast("double").alias("right"))
    return model, held.agg(F.count(F.lit(1)).alias("holdout_rows"), F.avg("right").alias("accuracy"))


def margins(model: PipelineModel, parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``fitted_score`` (to six places; null without text and where the
    margin is not a number) and ``predicted``, the model's plain label."""
    scored = model.transform(features_text(parsed))
    margin = vector_to_array("rawPrediction")[1]
    has_text = (F.col("title") != "") | (F.col("context") != "")
    return scored.select(*parsed.columns, F.when(has_text & ~F.isnan(margin), F.round(margin, 6)).alias("fitted_score"),
                         F.col("prediction").cast("int").alias("predicted"))

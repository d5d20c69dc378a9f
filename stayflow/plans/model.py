"""Chance of a live outcome from intake-side attributes (Spark ML).

Trained on animals taken in up to a cut-off year and scored on later ones.
Only intake-side columns are features: no outcome column and no stay, so
the score is available on the day of intake. Categorical attributes are
indexed, the age is imputed with the training median, and a
gradient-boosted tree ensemble learns the interactions (a puppy surrendered
by its owner differs from an injured stray adult). Training and scoring are
distributed Spark ML stages.

Boosting passes over its rows hundreds of times, so what it reads is kept
small: the fact rows are written once with the columns needed, each
attribute stays one feature (trees split on sets of its values), and animals
alike in all features and the outcome become one weighted row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.session import fresh_dir
from stayflow.sources import tables

CATEGORICAL = ("animal_type", "age_group", "intake_type", "intake_condition", "sex",
               "neuter_status_intake", "primary_breed")
NUMERIC = ("age_days_intake", "is_mix", "has_name", "intake_month")
LABEL = "is_live_outcome"
LAST_TRAINING_YEAR = 2022
#: The fact columns that a run reads, besides the animal's id.
COLUMNS = (*CATEGORICAL, *NUMERIC, LABEL, "intake_year")


@dataclass
class ModelRun:
    model: PipelineModel
    scores: DataFrame
    test_auc: float | None
    baseline_auc: float | None


def _prepare(fact: DataFrame) -> DataFrame:
    cols = {c: F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORICAL}
    nums = {c: F.col(c).cast("double") for c in NUMERIC}
    return fact.select("animal_id", *COLUMNS).withColumns({**cols, **nums, "label": F.col(LABEL).cast("double")})


def fit_model(train: DataFrame, max_iter: int = 40, depth: int = 5) -> PipelineModel:
    indexed, filled = [f"{c}_idx" for c in CATEGORICAL], [f"{c}_num" for c in NUMERIC]
    features = Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC), outputCols=filled, strategy="median")]).fit(train)
    alike = features.transform(train).groupBy(*indexed, *filled, "label").agg(F.count(F.lit(1)).cast("double").alias("animals"))
    # A bin for each value of an attribute, and one for values that training hasn't seen.
    bins = max(32, 1 + max(len(labels) for labels in features.stages[0].labelsArray))
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=[*indexed, *filled], outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", weightCol="animals", maxIter=max_iter, maxDepth=depth,
                      maxBins=bins, seed=7)]).fit(alike)
    return PipelineModel([*features.stages, *trees.stages])


def _auc(scored: DataFrame, score_col: str) -> float | None:
    if scored.where(F.col("label") == 1).limit(1).count() == 0 or \
            scored.where(F.col("label") == 0).limit(1).count() == 0:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def train_and_score(fact: DataFrame, last_training_year: int = LAST_TRAINING_YEAR,
                    model_path: str | None = None) -> ModelRun:
    spark = fact.sparkSession
    data = tables.write_and_read(_prepare(fact), fresh_dir(spark, "model-rows"))
    train = data.where(F.col("intake_year") <= last_training_year)
    test = data.where(F.col("intake_year") > last_training_year)
    model = fit_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = tables.write_and_read(
        model.transform(test).select("animal_id", "animal_type", "label", vector_to_array("probability")[1].alias("p_live")),
        fresh_dir(spark, "model-scores"))
    # One rate per animal type: a handful of rows.
    rates = train.groupBy("animal_type").agg(F.avg("label").alias("type_rate"))
    overall = train.agg(F.avg("label")).first()[0]
    baseline = scored.join(rates, "animal_type", "left").withColumn(
        "type_rate", F.coalesce("type_rate", F.lit(overall)))
    run = ModelRun(
        model=model,
        scores=scored.select("animal_id", "p_live"),
        test_auc=_auc(scored, "p_live"),
        baseline_auc=_auc(baseline, "type_rate"),
    )
    if model_path:
        metrics = spark.createDataFrame(
            [(run.test_auc, run.baseline_auc, last_training_year)],
            "test_auc double, baseline_auc double, last_training_year int")
        metrics.write.mode("overwrite").json(model_path.rstrip("/") + "_metrics")
    return run

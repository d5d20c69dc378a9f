"""How each attribute of an animal changes its odds of adoption, all else being equal (Spark ML).

A logistic regression on all attributes at once, with a small penalty on every level's effect, so that
no level has to serve as the reference and the effects of an attribute sum to 0. Animals that are alike in all
attributes are counted first and enter as weights.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("primary_breed", "age_group", "intake_type", "intake_condition", "neuter_status_intake", "has_name", "is_mix")
MOST_LEVELS = 2**31 - 1


def adoption_odds(fact: DataFrame) -> DataFrame:
    """One row per attribute and level: animals, adopted and the odds ratio e^effect. Null is a level."""
    levels = F.array(*[F.to_json(F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))) for a in ATTRIBUTES])
    adopted = F.coalesce(F.col("outcome_category") == "Adoption", F.lit(False)).cast("double")
    alike = fact.groupBy(levels.alias("levels"), adopted.alias("label")).agg(F.count(F.lit(1)).alias("animals")).cache()
    total = alike.agg(F.sum("animals")).first()[0]
    counted = alike.select(F.explode("levels").alias("name"), "label", "animals").groupBy("name").agg(
        F.sum("animals").alias("animals"), F.sum(F.when(F.col("label") == 1, F.col("animals")).otherwise(0)).alias("adopted"))
    schema = "struct<attribute:string,level:string>"
    if not total:
        return counted.select(F.from_json("name", schema).alias("of"), "animals", "adopted").select(
            "of.attribute", "of.level", "animals", "adopted", F.lit(1.0).alias("odds_ratio"))
    words = CountVectorizer(inputCol="levels", outputCol="features", vocabSize=MOST_LEVELS, minDF=1.0, binary=True).fit(alike)
    # The mean loss is what is minimised there, so half the squares are divided by the number of animals as well.
    model = LogisticRegression(weightCol="animals", regParam=1 / total, elasticNetParam=0.0, standardization=False,
                               maxIter=2000, tol=1e-13).fit(words.transform(alike))
    effects = fact.sparkSession.createDataFrame(
        zip(words.vocabulary, model.coefficients.toArray().tolist(), strict=True), "name string, effect double")
    return counted.join(effects, "name").select(F.from_json("name", schema).alias("of"), "animals", "adopted", F.exp("effect").alias("odds_ratio")).select(
        "of.attribute", "of.level", "animals", "adopted", "odds_ratio")

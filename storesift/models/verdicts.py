"""A language-agnostic, bag-of-words sentiment classifier for reviews."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storesift.functions.basics import WORD

NUM_HASH_FEATURES = 2**17
# Most hash buckets are empty, so add-one smoothing would dominate the counts of a small corpus.
SMOOTHING = 0.1


def train(reviews: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model in one pass over reviews with `text` and a boolean `label`."""
    labelled = reviews.select("text", F.col("label").cast("double").alias("target"))
    # One empty review per class smooths the priors, and lets training succeed when the
    # input is empty or has only one class.
    empty_reviews = reviews.sparkSession.range(2, numPartitions=1).select(
        F.lit("").alias("text"), F.col("id").cast("double").alias("target")
    )
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD, gaps=False),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="target", probabilityCol="chances", smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(labelled.unionByName(empty_reviews))


def score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the `probability` that each review is positive, based only on its `text`."""
    probability = vector_to_array(F.col("chances"))[1].alias("probability")
    return model.transform(reviews).select(*reviews.columns, probability)


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the `accuracy` and ROC AUC on the labelled reviews."""
    labelled = scored.filter("label IS NOT NULL").withColumn(
        "label", F.col("label").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("reviews"),
        F.avg((F.round("probability") == F.col("label")).cast("int")).alias("accuracy"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )

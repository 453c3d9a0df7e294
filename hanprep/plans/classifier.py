"""A classifier of answer quality level (1-4) trained on level-graded answers.

The level-graded job asked the model for answers of a given quality level, so
each successful answer of a ``v3`` run is a labelled example.  Features are
hashed words plus the logarithms of the answer's length in characters and words; the model is a
multinomial logistic regression fitted by Spark ML's distributed optimiser.
Questions are split into training and held-out sets by a hash of ``qid``, so
no question appears on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hanprep.functions.text import WHITESPACE_CLASS
from hanprep.operators.calllog import request_outcomes
from hanprep.session import materialize
from hanprep.sources.tables import GENERATION_CALLS, read_table

HOLDOUT_BUCKETS = 5  # one bucket of five is held out


def labelled_answers(calls: DataFrame) -> DataFrame:
    answers = (request_outcomes(calls.filter(F.col("job") == "v3"))
               .filter((F.col("stage") == "answer") & F.col("ok") & F.col("level").isNotNull()))
    words = F.filter(F.split("text", WHITESPACE_CLASS + "+"), lambda t: t != F.lit(""))
    return answers.select(
        "run_id", "qid", "sample_idx", "round", "level", "text",
        words.alias("words"),
        F.log1p(F.length("text")).alias("log_chars"),
        F.log1p(F.size(words)).alias("log_words"),
        (F.col("level") - 1).cast("double").alias("label"),
        (F.pmod(F.xxhash64("qid"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"))


def level_pipeline(num_features: int = 1 << 12) -> Pipeline:
    words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    assemble = VectorAssembler(inputCols=["tf_words", "log_chars", "log_words"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25,
                               regParam=0.01, family="multinomial")
    return Pipeline(stages=[words, assemble, model])


def train_and_predict(calls: DataFrame) -> DataFrame:
    """Fit on the training questions and predict every labelled answer.

    ``held_out`` marks the answers of questions the model never saw; their
    ``correct`` share is the model's accuracy.
    """
    data = materialize(labelled_answers(calls))
    model = level_pipeline().fit(data.filter(~F.col("held_out")))
    predicted = model.transform(data)
    return predicted.select(
        "run_id", "qid", "sample_idx", "round", "level", "held_out",
        (F.col("prediction") + 1).cast("int").alias("predicted_level"),
        ((F.col("prediction") + 1).cast("int") == F.col("level")).alias("correct"))


def held_out_accuracy(predictions: DataFrame) -> float:
    """The share of held-out answers whose level was predicted correctly."""
    return predictions.filter("held_out").agg(
        F.avg(F.col("correct").cast("double"))).first()[0]


def answer_level_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every level-graded answer with its true and predicted quality level."""
    return train_and_predict(read_table(spark, base_dir, GENERATION_CALLS))

"""The level classifier beats guessing the most common level on held-out questions."""

from pyspark.sql import functions as F

from hanprep.plans import classifier


def test_held_out_accuracy_beats_majority(spark, sf001):
    predictions = classifier.answer_level_classifier(spark, sf001)
    held = predictions.filter("held_out")
    assert held.count() > 0 and predictions.filter(~F.col("held_out")).count() > 0
    majority = held.groupBy("level").count().agg(F.max("count")).first()[0] / held.count()
    assert classifier.held_out_accuracy(predictions) > majority + 0.1
    assert set(r.predicted_level for r in predictions.select("predicted_level").distinct()
               .collect()) <= {1, 2, 3, 4}

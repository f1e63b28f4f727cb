"""Junk lead classifier, trained on the source, campaign and creation hour of historical leads."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import midnight
from tallymill.functions.text import first_matching_label
from tallymill.operators.skew import join_skewed
from tallymill.plans.marketing.channels import JUNK_STATUS
from tallymill.sources.workspace import materialize

TEST_FROM = date(2022, 6, 1)
# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**14


def junk_lead_scores(leads: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Fit a logistic regression on the labelled leads created before ``test_from`` and score all leads.

    Labelled leads created on or after that date form the ``test`` split, held out for evaluation.
    Scores are null if the training set is empty.
    """
    is_unlabelled = F.col("lead_status").isNull() | F.col("created_time").isNull()
    split = first_matching_label(
        {
            "unlabelled": is_unlabelled,
            "train": F.col("created_time") < midnight(test_from),
        },
        "test",
    )
    is_junk = F.col("lead_status") == JUNK_STATUS
    examples = leads.select(
        "id",
        split.alias("split"),
        is_junk.alias("is_junk"),
        _feature_text().alias("description"),
    )

    # Aggregate leads with identical features into weighted rows for training and scoring.
    label = F.when(F.col("split") == "train", F.col("is_junk").cast("double"))
    weighted = materialize(
        examples.groupBy("description", label.alias("label")).count(), "lead-kinds"
    )
    training = weighted.filter(F.col("label").isNotNull())
    if training.isEmpty():
        return examples.select(
            "id", "split", "is_junk", F.lit(None).cast("double").alias("score")
        )

    lr = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    predictions = lr.fit(_with_features(training)).transform(
        _with_features(weighted.select("description").distinct())
    )
    scores = predictions.select(
        "description", (1 - vector_to_array("probability")[0]).alias("score")
    )
    return join_skewed(examples, scores, ["description"]).drop("description")


def _feature_text() -> Column:
    """Build the model's only input: the creation hour and the normalized source and campaign text."""
    normalized_text = F.regexp_replace(
        F.lower(F.concat_ws(" ", "lead_source", "custom_campaign")), r"\P{L}+", " "
    )
    return F.concat_ws(" ", F.hour("created_time").cast("string"), normalized_text)


def _with_features(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("terms", F.split("description", " "))
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(tokenized)

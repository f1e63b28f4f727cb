"""Audience prediction for untagged products, trained on the text of keyword-tagged products.

The model is naive Bayes. Training is one aggregation and scoring is one join, so there is no limit
on the vocabulary size or the number of products.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero
from tallymill.functions.text import first_matching_label
from tallymill.operators import sizing
from tallymill.operators.skew import join_skewed
from tallymill.plans.marketplace.audience import AUDIENCES, UNKNOWN, tag_gender
from tallymill.sources.workspace import materialize

TEST_FROM = date(2022, 4, 1)
# Chi-squared feature selection threshold (p = 0.001) for a term's distribution across audiences.
# Without it, brand names and other noise outweigh the few informative terms.
MIN_CHI_SQUARED = 16.3
# Log-probabilities are stored as fixed-point integers so that their sum is order-independent.
_SCALE = 1_000_000
# Sentinel term added to every product; its counts give the class sizes.
_ALL_PRODUCTS_TERM = ""


def learned_gender_tags(products: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Train on the keyword tags of products created before ``test_from`` and predict labels for all products.

    Tagged products created on or after that date form the ``test`` split. Predictions are null
    if the training set is empty.
    """
    split = first_matching_label(
        {
            "unknown": F.col("gender") == UNKNOWN,
            "train": F.col("create_date") < test_from,
        },
        "test",
    )
    tokenized = tag_gender(sizing.spread(products)).select(
        "product_id",
        F.col("gender").alias("rule_gender"),
        split.alias("split"),
        _extract_terms().alias("terms"),
    )
    id_columns = ["product_id", "rule_gender", "split"]
    labels = [audience.label for audience in AUDIENCES]
    # Materialize large inputs so that counting, skew detection and scoring don't each re-extract the terms.
    terms = sizing.materialize_if_large(tokenized).select(
        *id_columns, F.explode("terms").alias("term")
    )
    term_counts = materialize(
        terms.filter(F.col("split") == "train")
        .groupBy("term")
        .agg(
            *(
                F.count_if(F.col("rule_gender") == label).alias(label)
                for label in labels
            )
        ),
        "term-counts",
    )
    totals_row = term_counts.filter(F.col("term") == _ALL_PRODUCTS_TERM).first()
    if totals_row is None:
        null_predictions = {
            "predicted_gender": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return terms.select(id_columns).distinct().withColumns(null_predictions)

    class_sizes = {label: totals_row[label] for label in labels if totals_row[label]}
    scores = (
        join_skewed(
            terms, _compute_term_weights(term_counts, class_sizes), ["term"], "left"
        )
        .groupBy(id_columns)
        .agg(
            *(
                (null_to_zero(F.sum(label)) / _SCALE + math.log(size)).alias(label)
                for label, size in class_sizes.items()
            )
        )
        .withColumn("best", F.array_max(F.array(*class_sizes)))
    )
    return scores.select(
        *id_columns,
        first_matching_label(
            {label: F.col(label) == F.col("best") for label in class_sizes}
        ).alias("predicted_gender"),
        (1 / sum(F.exp(F.col(label) - F.col("best")) for label in class_sizes)).alias(
            "confidence"
        ),
    )


def _compute_term_weights(
    term_counts: DataFrame, class_sizes: Mapping[str, int]
) -> DataFrame:
    """Return the smoothed log-probability per audience of each term that passes the chi-squared test."""
    occurrences = sum(F.col(label) for label in class_sizes)
    expected = {
        label: occurrences * (size / sum(class_sizes.values()))
        for label, size in class_sizes.items()
    }
    chi_squared = sum(
        (F.col(label) - expected[label]) ** 2 / expected[label] for label in class_sizes
    )
    selected_terms = term_counts.filter(chi_squared >= MIN_CHI_SQUARED)
    totals = selected_terms.agg(
        *(F.sum(F.col(label) + 1).alias(label) for label in class_sizes)
    ).first()
    return selected_terms.select(
        "term",
        *(
            (F.log((F.col(label) + 1) / totals[label]) * _SCALE)
            .cast("bigint")
            .alias(label)
            for label in class_sizes
        ),
    )


def _extract_terms() -> Column:
    """Extract the category and distinct character bigrams, since Chinese has no spaces to tokenize on."""
    bigrams = F.regexp_extract_all(
        _mask_keywords("product_name", "product_details"), F.lit(r"(?=(\p{L}\p{L}))"), 1
    )
    return F.array_union(
        bigrams,
        F.array(
            F.concat(F.lit("category:"), _mask_keywords("category")),
            F.lit(_ALL_PRODUCTS_TERM),
        ),
    )


def _mask_keywords(*columns: str) -> Column:
    """Concatenate text columns and mask the tagging keywords, which leak the label and which untagged products lack."""
    keywords = [
        word
        for audience in AUDIENCES
        for word in audience.keywords + audience.detail_keywords
    ]
    return F.regexp_replace(F.concat_ws(" ", *columns), "|".join(keywords), " ")

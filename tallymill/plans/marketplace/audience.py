"""Keyword-based tagging of products with their target audience."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import first_matching_label, contains_any_keyword


@dataclass(frozen=True)
class Audience:
    """An audience label. ``keywords`` match the product name or details; ``detail_keywords`` only the details."""

    label: str
    keywords: tuple[str, ...]
    detail_keywords: tuple[str, ...] = ()


# Keywords for each audience, in priority order: the first match takes precedence.
AUDIENCES = (
    Audience("Baby", ("婴儿", "儿童", "幼儿")),  # infant, child, toddler
    Audience(
        "Neutral", ("男女",), ("情侣", "中性", "通用")
    ),  # men and women; couples, unisex, universal
    Audience("Female", ("女",)),
    Audience("Male", ("男",)),
)
UNKNOWN = "Unknown"


def tag_gender(
    products: DataFrame, audiences: Sequence[Audience] = AUDIENCES
) -> DataFrame:
    """Overwrite ``gender`` by matching keywords against the product name and details as plain text."""
    matches = {
        audience.label: contains_any_keyword(F.col("product_name"), *audience.keywords)
        | contains_any_keyword(
            F.col("product_details"), *audience.keywords, *audience.detail_keywords
        )
        for audience in audiences
    }
    return products.withColumn("gender", first_matching_label(matches, UNKNOWN))

"""A document quality classifier: gradient-boosted trees that use only text statistics as features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    Ragged,
    split_batches,
    split_text_batches,
    make_arrow_udf,
    flat,
    map_batches,
)
from tallymill.llm.boosting import BoostingConfig, TreeEnsemble, fit_trees
from tallymill.llm.corpus import bounded_sample, null_to_empty, select_texts
from tallymill.llm.words import window_hashes, word_hashes

MIN_SCORE = 0.7

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_REPEAT_WIDTHS = (1, 2, 5)
STATISTICS = (
    "log_words",
    "bytes_per_word",
    "stutter_share",
    *(f"repeated_{width}_word_share" for width in _REPEAT_WIDTHS),
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit trees to at most ``max_rows`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels and labels without a
    document are ignored, conflicting labels resolve to the lowest, and duplicate rows count once. If there
    are no labels, the model predicts the prior of ``boosting`` for every text.
    """
    corpus = select_texts(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(corpus.select("doc_id"), "doc_id", "left_semi"), max_rows
    )

    def extract_features(batches):
        for batch in split_batches(batches):
            stats = text_statistics(batch["text"])
            yield batch["doc_id"], batch["quality"], Ragged.of(
                stats.ravel(), [len(STATISTICS)] * len(stats)
            ).to_arrow()

    labelled = corpus.join(F.broadcast(sampled_labels), "doc_id")
    features = map_batches(
        labelled,
        extract_features,
        "doc_id bigint, quality bigint, statistics array<double>",
    )
    sample = bounded_sample(features.distinct(), max_rows).toArrow()
    return fit_trees(
        flat(sample["statistics"]).reshape(-1, len(STATISTICS)),
        sample["quality"].to_numpy(),
        boosting,
    )


def quality_score(docs: DataFrame, model: TreeEnsemble) -> Column:
    """Return the probability that ``text`` is high quality. Null and empty texts score as texts without words."""

    @make_arrow_udf(docs, "double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.predict(text_statistics(batch))
                    for batch in split_text_batches(texts)
                ]
            )
        )

    return score(null_to_empty("text"))


def score_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``score`` and ``predicted`` label: 1 if the score is at least ``min_score``, else 0."""
    scored = select_texts(docs).select(
        "doc_id", quality_score(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all their columns."""
    return docs.filter(quality_score(docs, model) >= min_score)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a feature matrix with one row of ``STATISTICS`` per text."""
    text_bytes = Ragged.utf8(texts)
    words = word_hashes(texts)
    word_count = np.maximum(words.lengths, 1)
    adjacent_repeats = words.sums(
        (words.values == np.roll(words.values, 1)) & (words.places > 0)
    )
    ngram_repeats = [
        _count_repeats(window_hashes(words, width)) for width in _REPEAT_WIDTHS
    ]
    byte_freqs = np.array(
        [np.bincount(text, minlength=256) / max(len(text), 1) for text in text_bytes]
    )
    class_freqs = [
        byte_freqs[:, list(byte_class)].sum(axis=1)
        for byte_class in _BYTE_CLASSES.values()
    ]
    per_word_ratios = [
        count / word_count
        for count in (text_bytes.lengths, adjacent_repeats, *ngram_repeats)
    ]
    return np.column_stack([np.log1p(words.lengths), *per_word_ratios, *class_freqs])


def _count_repeats(hashes: Ragged) -> np.ndarray:
    """Count the values in each row that duplicate an earlier value."""
    return np.array(
        [np.count_nonzero(row[1:] == row[:-1]) for row in map(np.sort, hashes)]
    )

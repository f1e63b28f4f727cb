"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, decontaminate, mask secrets, tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Every stage treats null text as empty, and
empty input produces empty output. See the individual operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    byte_bpe,
    decontamination,
    jobs,
    near_duplicates,
    quality_model,
    secret_scan,
)
from tallymill.llm.corpus import read_table
from tallymill.sources.warehouse import Outputs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return quality_model.drop_low_quality(docs, jobs.quality_classifier(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping one row with the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents. ``n_chars`` is updated wherever the text changes."""
    return secret_scan.mask_secrets(
        docs, jobs.train_starter_secret_model(docs), length_column="n_chars"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, returning ``doc_id``, token ``ids`` and ``n_tokens``."""
    return byte_bpe.encode_texts(docs, jobs.load_byte_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes a Parquet table that the next one reads.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage. Use a new
    output directory for each new corpus.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = outputs.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs

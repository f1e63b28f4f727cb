"""Jobs that run each operator on a full input table and return auditable row-level results.

Large outputs, such as token ids and payloads, are summarized by size and checksum.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    byte_bpe,
    decontamination,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    suffix_tree,
    token_files,
    web_archives,
)
from tallymill.llm.boosting import TreeEnsemble
from tallymill.llm.char_cnn import Classifier
from tallymill.llm.corpus import bounded_sample, assign_fold, read_table
from tallymill.llm.personal_kinds import KINDS
from tallymill.llm.secret_examples import generate_synthetic_findings
from tallymill.llm.tokenizing import vocabulary_path
from tallymill.settings import DEFAULT_RUN_DATE
from tallymill.sources.warehouse import Outputs

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def export_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to range-coded files, then read them back and return a summary for each document."""
    folder = Outputs(spark, output_dir).path("token_ids")
    docs = read_table(spark, input_dir, "documents")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, folder, tokenizer_path, end_id=END_ID)
    return token_files.read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    config = near_duplicates.SimilarityConfig(threshold)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, input_dir, "documents"), config
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with a probabilistic suffix tree, holding out 10% of them from training."""
    docs = read_table(spark, input_dir, "documents")
    is_holdout = assign_fold(10) == 0
    model = suffix_tree.train_language_model(docs.filter(~is_holdout))
    train_tokens = F.lit(model.training_tokens).cast("bigint").alias("train_tokens")
    return suffix_tree.score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best match and its location."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report all credential spans in each document, with counts and a checksum of the rule-based matches."""
    docs = read_table(spark, input_dir, "documents")
    findings = secret_scan.find_secrets(docs, train_starter_secret_model(docs))
    return findings.select(
        "doc_id",
        *_span_report_columns(
            "secrets", F.filter("secrets", secret_scan.is_rule), secret_scan.RULES
        ),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with boosted trees, holding out 25% of the labels from training."""
    docs = read_table(spark, input_dir, "documents")
    scores = quality_model.score_quality(docs, quality_classifier(spark, input_dir))
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def archive_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write pages to ZIP-packaged web archives, then read them back and return a summary for each record."""
    folder = Outputs(spark, output_dir).path("web_archives")
    captured_at = datetime.combine(run_date, time())
    packages = web_archives.write_packages(
        read_table(spark, input_dir, "pages"), folder, captured_at
    )
    records = web_archives.read_records(web_archives.locate_records(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report checksums of the token ids and decoded bytes."""
    vocabulary = load_byte_vocabulary(tokenizer_dir)
    encoded = byte_bpe.encode_texts(
        read_table(spark, input_dir, "documents"), vocabulary
    )
    return byte_bpe.decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a checksum of those marked ``certain``."""
    docs = read_table(spark, input_dir, "documents")
    findings = personal_data.find_personal_data(
        docs, personal_data.train_span_models(docs)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    kinds = [kind.name for kind in KINDS if kind.is_certain]
    return findings.select(
        "doc_id", *_span_report_columns("spans", certain_spans, kinds)
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the quality thresholds for its language and source."""
    return quality_rules.apply_quality_rules(read_table(spark, input_dir, "documents"))


def quality_classifier(spark: SparkSession, input_dir: str) -> TreeEnsemble:
    """Train boosted trees on the labelled documents in ``input_dir``, excluding the 25% holdout."""
    labels = read_table(spark, input_dir, "labels").filter(~_is_holdout())
    return quality_model.train_quality_model(
        read_table(spark, input_dir, "documents"), labels
    )


def train_starter_secret_model(
    docs: DataFrame, max_rule_labelled: int = 2_000
) -> Classifier:
    """Train a classifier on synthetic findings plus up to ``max_rule_labelled`` rule-labelled ones from ``docs``."""
    rule_labelled = bounded_sample(
        secret_scan.rule_labelled_findings(docs).distinct(), max_rule_labelled
    )
    return secret_scan.train_secret_model(
        generate_synthetic_findings(docs.sparkSession).unionByName(rule_labelled)
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.load(vocabulary_path(BYTE_RANKS, tokenizer_dir))


def _is_holdout() -> Column:
    return assign_fold(4) == 2


def _span_report_columns(
    spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def format_spans(spans: Column | str) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]

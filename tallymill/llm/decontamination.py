"""Detect documents that contain a benchmark item, either intact or as reordered fragments.

A seed is a token n-gram of the minimum tile length, so every tile consists of seeds shared by the
document and the item. A single scan reduces each document to an excerpt: the spans whose seeds pass a
Bloom filter built from the benchmark. Only excerpts are shuffled, and those with identical spans are
deduplicated into one passage regardless of their document offsets. A join on seeds then produces the
(passage, item) pairs for greedy string tiling. Each item's most frequent seeds are excluded from the
join as long as they cannot reach the required coverage on their own, so boilerplate phrases generate
no pairs and no match is lost.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import bloom
from tallymill.llm.batches import Batches, Columns, Ragged, split_batches, map_batches
from tallymill.llm.corpus import null_to_empty, text_version, select_texts
from tallymill.llm.tiling import greedy_tiles
from tallymill.llm.words import window_hashes, word_hashes
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

_TEXT_KEYS = ["doc_id", "version"]
_ITEMS_SCHEMA = "item_id bigint, tokens array<bigint>, seeds array<bigint>"
_EXCERPTS_SCHEMA = "doc_id bigint, version bigint, seeds array<bigint>, excerpt array<bigint>, places array<bigint>"
_PASSAGE_COLUMNS = ["passage", "seeds", "excerpt", "gaps"]
_MATCHES_SCHEMA = (
    "passage bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: bigint, text_start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    Tiles of at least ``min_match`` tokens must cover ``min_coverage`` of the item or ``enough_tokens``
    of its tokens, whichever is less.
    """

    min_match: int = 4
    min_coverage: float = 0.6
    enough_tokens: int = 32

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile needs at least one token, and the coverage must be above 0 and at most 1"
            )
        if self.enough_tokens < 1:
            raise ValueError("a leak needs at least one token")

    def tokens_needed(self, item_length: int) -> int:
        return min(
            math.ceil(round(self.min_coverage * item_length, 9)), self.enough_tokens
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best match's ``item_id``, ``coverage`` and ``tiles`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are lowercased alphanumeric runs, and tile positions
    are token offsets. Items with identical tokens are deduplicated, keeping the smallest id. Items shorter
    than ``min_match``, including empty and null ones, never match. Coverage ties go to the smallest id.
    Uncontaminated rows, including all empty or null texts, have zero coverage and null item and tiles.
    """

    def to_document_offset(tile: Column) -> Column:
        return tile.withField("text_start", F.col("places")[tile["text_start"]])

    return _scan_for_contamination(docs, benchmark, leak).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.transform("best.tiles", to_document_offset).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    flagged = materialize(
        _scan_for_contamination(docs, benchmark, leak)
        .filter("n_items > 0")
        .select(_TEXT_KEYS)
        .distinct(),
        "leaking",
    )
    same_text = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        text_version(docs["text"]) == flagged["version"]
    )
    return docs.join(flagged, same_text, "left_anti")


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, leak: ContaminationConfig
) -> DataFrame:
    """Return each row's excerpt token offsets (``places``), plus ``n_items`` and the ``best`` match if contaminated."""
    items = _prepare_benchmark_items(benchmark, leak)
    item_seeds = items.select("item", F.posexplode("seeds").alias("start", "seed"))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build(item_seeds, "seed")
    )
    corpus = select_texts(docs).withColumn("version", text_version())
    excerpts = map_batches(
        corpus,
        partial(_extract_excerpts, sieve=bloom_filter, leak=leak),
        _EXCERPTS_SCHEMA,
    ).withColumn("gaps", _gap_positions())
    excerpts = materialize(
        excerpts.withColumn("passage", F.xxhash64("excerpt", "gaps")), "excerpts"
    )
    passages = materialize(
        excerpts.filter(F.size("seeds") > 0).select(_PASSAGE_COLUMNS).distinct(),
        "passages",
    )

    hits = passages.select(
        "passage", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_counts = item_seeds.join(hits.groupBy("seed").count(), "seed")
    by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "start", "seed")), asc=False
    ).alias("seen")
    ranked_seeds = (
        seed_counts.groupBy("item")
        .agg(by_frequency)
        .join(items.select("item", F.size("tokens").alias("size")), "item")
    )
    probes = materialize(
        map_batches(
            ranked_seeds,
            partial(_select_probe_seeds, leak=leak),
            "item bigint, seed bigint",
        ),
        "probes",
    )

    pairs = join_skewed(hits, probes, ["seed"]).select("passage", "item").distinct()
    candidates = join_skewed(
        pairs.join(passages.drop("seeds"), "passage"),
        items.drop("seeds"),
        ["item"],
        probe=pairs,
    )
    matches = map_batches(
        candidates.repartition("passage", "item"),
        partial(_match_tiles, leak=leak),
        _MATCHES_SCHEMA,
    )
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")
    ).alias("best")
    match_summary = materialize(
        matches.groupBy("passage").agg(F.count("*").alias("n_items"), best_match),
        "verdicts",
    )
    return join_skewed(
        excerpts.select(*_TEXT_KEYS, "passage", "places"),
        match_summary,
        ["passage"],
        "left",
    )


def _gap_positions() -> Column:
    """Return the excerpt indices that immediately follow omitted document tokens."""
    positions = F.col("places")
    return F.array_compact(
        F.transform(
            positions, lambda pos, i: F.when(pos - F.get(positions, i - 1) > 1, i)
        )
    )


def _tokenize(column: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return word_hashes(normalized, string.whitespace + string.punctuation)


def _prepare_benchmark_items(
    benchmark: DataFrame, leak: ContaminationConfig
) -> DataFrame:
    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            tokens = _tokenize(batch["text"])
            yield batch["item_id"], tokens.to_arrow(), window_hashes(
                tokens, leak.min_match
            ).to_arrow()

    texts = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        null_to_empty("text").alias("text"),
    )
    distinct = (
        map_batches(texts, tokenize, _ITEMS_SCHEMA)
        .groupBy("tokens", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    return materialize(distinct.withColumn("item", F.xxhash64("tokens")), "items")


def _extract_excerpts(
    batches: Batches, sieve: Broadcast, leak: ContaminationConfig
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        tokens = _tokenize(batch["text"])
        seeds = window_hashes(tokens, leak.min_match)
        hits = bloom.passing(sieve.value, seeds.values)
        hit_seeds = Ragged(seeds.values[hits], np.searchsorted(hits, seeds.offsets))
        hit_starts = hits + (tokens.offsets - seeds.offsets)[hit_seeds.row_numbers]
        covered = np.unique(hit_starts[:, None] + np.arange(leak.min_match))
        excerpt = Ragged(
            tokens.values[covered], np.searchsorted(covered, tokens.offsets)
        )
        positions = Ragged(
            covered - tokens.offsets[excerpt.row_numbers], excerpt.offsets
        )
        yield batch["doc_id"], batch[
            "version"
        ], hit_seeds.to_arrow(), excerpt.to_arrow(), positions.to_arrow()


def _select_probe_seeds(
    batches: Batches, leak: ContaminationConfig
) -> Iterator[Columns]:
    """Select each item's join seeds, skipping the most frequent while their combined coverage is below the minimum."""
    for batch in batches:
        items, probes = [], []
        for row in batch.to_pylist():
            covered = set()
            min_tokens = leak.tokens_needed(row["size"])
            for seed in row["seen"]:
                covered.update(range(seed["start"], seed["start"] + leak.min_match))
                if len(covered) >= min_tokens:
                    items.append(row["item"])
                    probes.append(seed["seed"])
        yield items, probes


def _match_tiles(batches: Batches, leak: ContaminationConfig) -> Iterator[Columns]:
    """Yield pairs whose tiles meet the required coverage. Tiles never span gaps and use excerpt-relative offsets."""
    for batch in batches:
        rows, coverages, tilings = [], [], []
        for row, pair in enumerate(
            zip(batch["tokens"], batch["excerpt"], batch["gaps"], strict=True)
        ):
            item, excerpt, gaps = (cell.values.to_numpy() for cell in pair)
            text, positions = np.insert(excerpt.astype(object), gaps, None), np.insert(
                np.arange(len(excerpt)), gaps, -1
            )
            tiles = greedy_tiles(item.tolist(), text.tolist(), leak.min_match)
            if (n_covered := sum(tile.length for tile in tiles)) >= leak.tokens_needed(
                len(item)
            ):
                rows.append(row)
                coverages.append(n_covered / len(item))
                tilings.append(
                    [
                        tile._replace(text_start=positions[tile.text_start])
                        for tile in sorted(tiles)
                    ]
                )
        yield *batch.select(["passage", "item_id"]).take(
            pa.array(rows, pa.int64())
        ).columns, coverages, tilings

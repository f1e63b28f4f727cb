"""Word-level language model implemented as a probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Each state of the tree is a context
of preceding words, and its parent is the same context with the earliest word removed. A context is
retained if it is frequent and its next-token distribution diverges from its parent's. Each token is
predicted from the state for the longest retained suffix of the preceding words.

States and next-token counts both grow with the corpus, so they are stored in sharded tables, with
each state keyed by its context hash. Documents are processed in chunks, and each chunk shuffles its
deduplicated events to the shards as binary payloads (see ``parcels``). An event is a token plus the
longest preceding context that may be a state. States ending in the same word are co-located, so an
event also covers all shorter contexts; only the root needs separate events. Only a ``ShardLayout``
and Bloom filters are broadcast. Both are bounded in size, and they reduce I/O and computation
without affecting the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import bloom, parcels
from tallymill.llm.batches import (
    Batches,
    Columns,
    Ragged,
    split_batches,
    split_text_batches,
    map_batches,
    map_shards,
    run_starts,
)
from tallymill.llm.corpus import apply_to_distinct_rows, select_texts
from tallymill.llm.words import extend, mix64, word_hashes
from tallymill.operators.sizing import get_shuffle_partitions
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

ROOT = 0
ROOT_PSEUDO_COUNT = 0.1

_NO_WORD = 0
_END_TOKEN = np.uint64(
    1
)  # Follows a text's last word and pads the context before its first word
_NUMERIC_TOKEN = 2  # Sentinel token that keys a state's total and distinct counts
_FIRST_WORD_ID = 3
_SHORT_WORDS = parcels.ESCAPE - _FIRST_WORD_ID
_SLOT_BITS = 19
_LAYOUT_SAMPLE_BYTES = 32 << 20
_PIECE_BYTES, _PIECE_TOKENS = (
    256 << 10,
    32 << 10,
)  # Small enough for the working arrays to fit in CPU cache
_BUCKETS_PER_SHARD = 16
_UNMERGED_EVENTS = 500_000
_MIN_TESTED_COUNT = 5
_CONTEXTS_PER_WORD = 8
_PARCELS_SCHEMA = "shard int, parcel binary"
_SCORES_SCHEMA = "doc_id bigint, version bigint, n_tokens bigint, n_known bigint, base_score double, score double"

# Returns the indices of the contexts that may be states.
_ContextFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TreeConfig:
    """Thresholds that determine which contexts the tree retains.

    A context has at most ``depth`` words and must occur at least ``min_count`` times, regardless of corpus
    size. Its Kullback-Leibler divergence from its parent must be at least ``min_divergence`` nats, and
    ``significance`` standard deviations above the value expected by chance. Tasks process about
    ``chunk_bytes`` of text at a time; this setting does not affect the result.
    """

    depth: int = 3
    min_count: int = 10
    min_divergence: float = 0.02
    significance: float = 3.0
    chunk_bytes: int = 6 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Token encoding and shard assignment. Does not affect counts or scores.

    Words in ``common`` get compact IDs, looked up in ``slots`` by hash prefix. All other words are
    identified by their hashes. To mitigate skew, states ending in a given word are partitioned by token
    across consecutive shards, and ``spreads`` holds the number of shards for each word.
    """

    common: np.ndarray
    slots: np.ndarray
    spreads: np.ndarray
    shards: int

    def tokens(self, column: pa.Array) -> Ragged:
        words = word_hashes(column)
        compact_ids = self.slots.take((words.values >> 64 - _SLOT_BITS).view(np.int64))
        token_ids = np.where(
            self.common.take(compact_ids) == words.values, compact_ids, words.values
        )
        return Ragged.of(
            np.insert(token_ids, words.offsets[1:], _END_TOKEN), words.lengths + 1
        )

    def spread(self, words: np.ndarray) -> np.ndarray:
        return self.spreads[np.minimum(words, len(self.spreads) - 1).view(np.int64)]

    def shard(self, words: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return ((mix64(words) >> 32) + salts) % self.shards

    def home(self, words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self.shard(words, (mix64(tokens) >> 32) * self.spread(words) >> 32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained tree: ``states`` with their ``total`` and ``distinct`` next-token counts, and per-token ``counts``.

    The root uses additive smoothing, adding 0.1 to every count and to a single unknown token. Other states
    use absolute discounting, subtracting 1 from each count and assigning that escape probability to the
    parent's distribution. ``next_tokens`` also includes counts for contexts that were tested and rejected.
    """

    states: DataFrame
    next_tokens: DataFrame
    training_tokens: int
    growth: TreeConfig
    layout: Broadcast

    @property
    def counts(self) -> DataFrame:
        return join_skewed(
            self.next_tokens.drop("parent", "word"),
            self.states.select("state"),
            ["state"],
        )


def train_language_model(
    docs: DataFrame, growth: TreeConfig = TreeConfig()
) -> LanguageModel:
    """Train a model on all rows. Each text is tokenized into words (with A-Z lowercased) plus one end token."""
    corpus = select_texts(docs).select("text")
    size = _size(corpus)
    layout = _plan_shard_layout(
        corpus, size, _partition_count(corpus, size, 2 * growth.chunk_bytes)
    )
    counts = _count_next_tokens(
        corpus,
        _build_frequent_context_filter(corpus, size, growth, layout),
        growth,
        layout,
    )
    distinct_tokens = F.when(F.col("token").isNull(), F.col("count")).otherwise(1)
    agg_exprs = F.sum("count").alias("total"), F.sum(distinct_tokens).alias("distinct")
    candidates = materialize(
        counts.groupBy("state", "parent", "word").agg(*agg_exprs), "candidates"
    )
    counts = counts.dropna(subset="token")
    root = candidates.filter(F.col("state") == ROOT)
    frontier = materialize(
        _filter_divergent_contexts(counts.drop("word"), candidates, growth), "diverging"
    )
    retained_states = root.unionByName(frontier)
    for _ in range(growth.depth - 1):
        frontier = candidates.join(
            frontier.select(F.col("parent").alias("state")).distinct(), "state"
        )
        retained_states = retained_states.unionByName(frontier)
    states = materialize(retained_states.drop("parent").distinct(), "states")
    return LanguageModel(
        states, counts, sum(row.total for row in root.collect()), growth, layout
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each row.

    ``score`` uses the full tree and ``base_score`` uses only the root. An empty or null text is scored as
    a single end token. A model trained on an empty corpus assigns every token a probability of 1.
    Duplicate rows are scored once and preserved in the output.
    """
    return apply_to_distinct_rows(docs, partial(_score_distinct, model=model))


def _score_distinct(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    depth = model.growth.depth
    layout = model.layout
    context_filter = _build_context_filter(model.states)

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, _PIECE_BYTES):
            yield batch["doc_id"], batch["version"], *parcels.pack_rows(
                layout.value.tokens(batch["text"])
            )

    def extract_events(chunk: pa.Table) -> tuple[pa.Table, _Events]:
        # Responses are matched to events by position, so both passes over a chunk must use the same row order.
        chunk = chunk.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        batches = split_batches(chunk.to_batches(), 2 * _PIECE_TOKENS, "narrow")
        tokens = (
            parcels.unpack_rows(batch["narrow"], batch["wide"]) for batch in batches
        )
        return chunk, _Events(tokens, depth, context_filter, layout.value)

    def build_requests(chunk: pa.Table) -> pa.Table:
        _, events = extract_events(chunk)
        shards, packed = parcels.pack_by_destination(events.shards, events.distinct)
        return pa.table(
            [shards, packed, pa.repeat(chunk["chunk"][0], len(shards))],
            ["shard", "parcel", "chunk"],
        )

    def score(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_chunk(*extract_events(chunk), responses)

    num_chunks = _partition_count(corpus, _size(corpus), model.growth.chunk_bytes)
    tokenized = map_batches(
        corpus, tokenize, "doc_id bigint, version bigint, narrow binary, wide binary"
    )
    chunked = tokenized.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "version"), F.lit(num_chunks))
    ).repartition("chunk")
    message_schema = f"{_PARCELS_SCHEMA}, chunk bigint"
    requests = chunked.groupBy("chunk").applyInArrow(build_requests, message_schema)
    shard_inputs = requests.unionByName(_pack_model(model), allowMissingColumns=True)
    responses = map_shards(
        shard_inputs,
        layout.value.shards,
        _lookup_counts,
        message_schema,
        order=["chunk"],
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )


class _Events:
    """Deduplicated events for a chunk of texts. ``distinct`` holds one event per column, sorted by ``shards``.

    ``at_root`` holds the index of each token's root event. Tokens at ``positions`` also have an event with
    a context, whose index is in ``below``. ``lengths`` holds the token count of each text.
    """

    def __init__(
        self,
        batches: Iterable[Ragged],
        depth: int,
        sieve: _ContextFilter,
        layout: ShardLayout,
    ) -> None:
        batches = list(batches)
        self.lengths = np.concatenate([batch.lengths for batch in batches])
        token_codes, vocabulary = _dense_encode(
            np.concatenate([batch.values for batch in batches])
        )
        positions, start, end = [], 0, len(vocabulary)
        events = np.empty((max(depth, 1) + 1, end + len(token_codes)), np.uint64)
        events[0, :end], events[1:, :end] = vocabulary, _NO_WORD
        while batches:
            matches = _fill_histories(
                batch := batches.pop(0), depth, sieve, events[:, end:]
            )
            positions.append((matches + start).astype(np.int32))
            start = start + len(batch.values)
            end = end + len(matches)
        order, shards = _sort_events_by_shard(events[:, :end], layout)
        starts = run_starts(*_move_to_front(events, order))
        self.distinct = _move_to_front(events, starts)
        self.shards = shards[starts]
        event_indices = np.zeros(end, np.int32)
        event_indices[starts[1:]] = 1
        event_indices[order] = np.cumsum(event_indices, dtype=np.int32)
        self.at_root = event_indices[token_codes]
        self.positions = np.concatenate(positions)
        self.below = event_indices[len(vocabulary) :]


def _dense_encode(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode tokens, returning their codes and the vocabulary. Compact IDs bypass the hash table."""
    rare_indices = np.flatnonzero(tokens >= parcels.ESCAPE)
    compact_ids = tokens.astype(np.uint16)
    compact_ids[rare_indices] = parcels.ESCAPE
    is_used = np.bincount(compact_ids, minlength=parcels.ESCAPE + 1) > 0
    codes = (np.cumsum(is_used, dtype=np.int32) - 1).take(compact_ids)
    common_ids = np.flatnonzero(is_used[:-1]).view(np.uint64)
    rare_codes, rare_hashes = pd.factorize(tokens.take(rare_indices))
    codes[rare_indices] = rare_codes + len(common_ids)
    return codes, np.concatenate([common_ids, rare_hashes])


def _move_to_front(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix[:, columns]``, overwriting the matrix in place to avoid a copy."""
    for row in matrix:
        row[: len(columns)] = row.take(columns)
    return matrix[:, : len(columns)]


def _sort_events_by_shard(
    events: np.ndarray, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort events by shard and fingerprint, and the sorted shard IDs.

    The fingerprint uses only some bits of each word, so duplicates may not be adjacent and are then sent separately.
    """
    keys = np.arange(events.shape[1], dtype=np.uint64)
    index_bits = len(keys).bit_length()
    fingerprint_bits = 64 - layout.shards.bit_length() - index_bits
    for start in range(0, len(keys), _PIECE_TOKENS):
        tokens, words, *earlier_words = events[:, start : start + _PIECE_TOKENS]
        fingerprints = (
            words << 24 | (sum(earlier_words) & 0xFF) << 16 | tokens & 0xFFFF
        ) & (1 << fingerprint_bits) - 1
        keys[start : start + _PIECE_TOKENS] |= (
            layout.home(words, tokens) << fingerprint_bits | fingerprints
        ) << index_bits
    keys.sort()
    shards = (keys >> fingerprint_bits + index_bits).astype(np.int32)
    keys &= (1 << index_bits) - 1
    return keys.view(np.int64), shards


def _fill_histories(
    tokens: Ragged, depth: int, sieve: _ContextFilter, events: np.ndarray
) -> np.ndarray:
    """Return the positions of tokens whose preceding word passes the context filter.

    Fills one column of ``events`` per position with the token and then its context words, most recent first.
    """
    words = np.roll(tokens.values, 1)
    contexts = extend(np.full(1, ROOT, np.uint64), words)
    positions = sieve(contexts) if depth else np.arange(0)
    words = words.take(positions)
    contexts = contexts.take(positions)
    event_indices = np.arange(len(positions))
    events = events[:, : len(positions)]
    events[0], events[1], events[2:] = tokens.values.take(positions), words, _NO_WORD
    for lag in range(2, depth + 1):
        at_start = words == _END_TOKEN
        words = tokens.values.take(positions.take(event_indices) - lag, mode="wrap")
        words[at_start] = _END_TOKEN
        contexts = extend(contexts, words)
        matches = sieve(contexts)
        words = words.take(matches)
        contexts = contexts.take(matches)
        event_indices = event_indices.take(matches)
        events[lag][event_indices] = words
    return positions


def _iter_levels(events: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the event indices, states and parent states for each tree level, starting at the root."""
    event_indices = np.arange(events.shape[1])
    states = np.full(events.shape[1], ROOT, np.uint64)
    root_indices = np.flatnonzero(events[1] == _NO_WORD)
    yield root_indices, states[root_indices], states[root_indices]
    for words in events[1:]:
        active = np.flatnonzero(words[event_indices] != _NO_WORD)
        event_indices = event_indices[active]
        parents = states[active]
        states = extend(parents, words[event_indices])
        yield event_indices, states, parents


def _response_offsets(events: np.ndarray) -> np.ndarray:
    """Return the start offset of each event's responses (one per level), followed by the final end offset."""
    return np.append(0, np.cumsum(1 + np.count_nonzero(events[2:] != _NO_WORD, axis=0)))


def _size(corpus: DataFrame) -> int:
    """Return the corpus size in bytes, including a per-row overhead so that empty texts also count."""
    return corpus.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0


def _partition_count(corpus: DataFrame, size: int, partition_bytes: int) -> int:
    return max(get_shuffle_partitions(corpus), math.ceil(size / partition_bytes))


def _build_context_filter(states: DataFrame) -> _ContextFilter:
    bloom_filter = states.sparkSession.sparkContext.broadcast(
        bloom.build(states, "state", _CONTEXTS_PER_WORD)
    )
    return lambda contexts: bloom.passing(bloom_filter.value, contexts)


def _plan_shard_layout(corpus: DataFrame, size: int, num_shards: int) -> Broadcast:
    """Build and broadcast a shard layout from sampled word frequencies.

    Each word is spread over enough shards to contribute at most about a quarter of an average shard's load
    to each, capped at ``num_shards``.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield np.unique(
                word_hashes(batch["text"]).values.view(np.int64), return_counts=True
            )
            yield [None], [batch.num_rows]

    sample = corpus.sample(min(1.0, _LAYOUT_SAMPLE_BYTES / max(size, 1)), seed=0)
    counts = (
        map_batches(sample, count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    top_words = counts.orderBy(F.desc("count"), "word").limit(_SHORT_WORDS).toArrow()
    words = top_words.drop_null()
    total = max(top_words["count"].to_numpy().sum(), 1)
    word_counts = words["count"].to_numpy()
    frequencies = (
        np.concatenate([[total, total - word_counts.sum(), 0], word_counts, [0]])
        / total
    )
    shards_per_word = (
        np.ceil(4 * num_shards * frequencies).clip(1, num_shards).astype(np.uint64)
    )
    hashes = words["word"].to_numpy().astype(np.uint64)
    slots = np.zeros(1 << _SLOT_BITS, np.uint16)
    used_slots, top_ranks = np.unique(hashes >> 64 - _SLOT_BITS, return_index=True)
    slots[used_slots] = top_ranks + _FIRST_WORD_ID
    return corpus.sparkSession.sparkContext.broadcast(
        ShardLayout(
            np.pad(hashes, (_FIRST_WORD_ID, 0)), slots, shards_per_word, num_shards
        )
    )


def _build_frequent_context_filter(
    corpus: DataFrame, size: int, growth: TreeConfig, layout: Broadcast
) -> _ContextFilter:
    """Build a filter that accepts every context occurring at least ``min_count`` times.

    Contexts are counted in bins keyed by hash prefix, with roughly as many bins as tokens. Collisions can
    only increase a count, so there are no false negatives.
    """
    shard_bits = layout.value.shards.bit_length()
    bin_bits = (size // layout.value.shards // 8).bit_length()
    discarded_bits = 64 - shard_bits - bin_bits

    def hash_contexts_to_bins(column: pa.Array) -> np.ndarray:
        tokens = layout.value.tokens(column)
        words = tokens.values
        contexts = np.full(1, ROOT, np.uint64)
        bins = np.empty(
            (growth.depth, len(words)), np.uint32 if discarded_bits >= 32 else np.uint64
        )
        for level in bins:
            words = np.roll(words, 1)
            words[tokens.offsets[:-1]] = _END_TOKEN
            contexts = extend(contexts, words)
            level[:] = contexts >> discarded_bits
        return bins.ravel()

    def count_contexts(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, growth.chunk_bytes):
            bins = np.concatenate(
                [
                    hash_contexts_to_bins(texts)
                    for texts in split_text_batches(batch["text"], _PIECE_BYTES)
                ]
            )
            bins.sort()
            yield from map(delta_encode_bins, np.array_split(bins, _BUCKETS_PER_SHARD))

    def delta_encode_bins(bins: np.ndarray) -> Columns:
        starts = run_starts(bins)
        bins, counts = bins.take(starts), np.diff(starts, append=len(bins))
        shards = bins >> bin_bits
        deltas = np.diff(bins, prepend=bins[:1])
        shard_starts = run_starts(shards)
        deltas[shard_starts] = bins[shard_starts] & (1 << bin_bits) - 1
        return parcels.pack_by_destination(
            shards, np.stack([deltas, counts.view(np.uint64)])
        )

    def find_frequent_bins(parts: Batches) -> Iterator[Columns]:
        totals = np.zeros(1 << bin_bits, np.uint64)
        for batch in parts:
            first_bin = batch["shard"][0].as_py() << bin_bits
            for deltas, counts in parcels.unpack(batch["parcel"]):
                totals[np.cumsum(deltas.view(np.int64))] += counts
        bins = np.flatnonzero(totals >= max(growth.min_count, 1)) + first_bin
        yield [mix64(bins.view(np.uint64)).view(np.int64)]

    partial_counts = map_batches(corpus, count_contexts, _PARCELS_SCHEMA)
    bin_filter = _build_context_filter(
        materialize(
            map_shards(
                partial_counts, 1 << shard_bits, find_frequent_bins, "state bigint"
            ),
            "contexts",
        )
    )
    return lambda contexts: bin_filter(mix64(contexts >> discarded_bits))


def _count_next_tokens(
    corpus: DataFrame, sieve: _ContextFilter, growth: TreeConfig, layout: Broadcast
) -> DataFrame:
    """Return the ``count`` of each ``token`` following each candidate context, with the context's last ``word``."""

    def count_chunk(batch: pa.RecordBatch) -> Columns:
        tokens = map(
            layout.value.tokens, split_text_batches(batch["text"], _PIECE_BYTES)
        )
        events = _Events(tokens, growth.depth, sieve, layout.value)
        counts = np.bincount(np.concatenate([events.at_root, events.below]))
        return parcels.pack_by_destination(
            events.shards, [*events.distinct, counts.view(np.uint64)]
        )

    partial_counts = map_batches(
        corpus,
        lambda batches: map(count_chunk, split_batches(batches, growth.chunk_bytes)),
        _PARCELS_SCHEMA,
    )
    aggregate_counts = partial(
        _aggregate_shard_counts, growth=growth, layout=layout, limit=_UNMERGED_EVENTS
    )
    schema = "token bigint, state bigint, parent bigint, word bigint, count bigint"
    return materialize(
        map_shards(partial_counts, layout.value.shards, aggregate_counts, schema),
        "next-tokens",
    )


def _merge_packed_events(packed: list[pa.Scalar], limit: int) -> np.ndarray:
    """Unpack events into a matrix with counts in the last row, merging duplicates when the buffer exceeds ``limit``."""
    buffer, num_events = [], 0
    for events in parcels.unpack(packed):
        buffer.append(events)
        num_events += events.shape[1]
        if num_events > limit:
            buffer = [np.concatenate(buffer, axis=1)]
            unique_indices, counts = _sum_by_key(
                reduce(extend, buffer[0][:-1], np.zeros(1, np.uint64)), buffer[0][-1]
            )
            buffer = [np.vstack([buffer[0][:-1].take(unique_indices, axis=1), counts])]
            num_events = len(unique_indices)
            limit = max(limit, 2 * num_events)
    return np.concatenate(buffer, axis=1)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the summed count for each distinct key, in ascending key order."""
    index_bits = len(keys).bit_length()
    # When a key and its index fit in one int64, sorting the packed values is several times faster than argsort.
    if int(keys.max()).bit_length() + index_bits < 64:
        order = (
            np.sort(keys.view(np.int64) << index_bits | np.arange(len(keys)))
            & (1 << index_bits) - 1
        )
    else:
        order = np.argsort(keys)
    starts = run_starts(keys[order])
    return order[starts], np.add.reduceat(counts[order], starts)


def _aggregate_shard_counts(
    parts: Batches, growth: TreeConfig, layout: Broadcast, limit: int
) -> Iterator[Columns]:
    """Aggregate a shard's counts, bucketed by last context word. Only one bucket is unpacked at a time."""
    buckets = defaultdict(list)
    for batch in split_batches(parts, _PIECE_BYTES, "parcel"):
        events = np.concatenate(list(parcels.unpack(batch["parcel"])), axis=1)
        bucket_ids = events[1].astype(np.uint8) % _BUCKETS_PER_SHARD
        order = np.argsort(bucket_ids, kind="stable")
        for bucket_id, payload in zip(
            *parcels.pack_by_destination(bucket_ids[order], events.take(order, axis=1)),
            strict=True,
        ):
            buckets[bucket_id].append(payload)
    for packed in buckets.values():
        yield from _state_counts(
            _merge_packed_events(packed, limit), growth, layout.value
        )


def _state_counts(
    events: np.ndarray, growth: TreeConfig, layout: ShardLayout
) -> Iterator[Columns]:
    """Yield the output rows of ``_count_next_tokens``.

    Smoothing discounts a count of 1 to zero in non-root states, so these singletons are pooled under a null
    token. A context stored entirely in this shard is pruned if neither it nor a longer context can be
    retained: it is too rare, or it has no testable token and therefore no divergence.
    """
    token_codes, vocabulary = pd.factorize(events[0])
    for event_indices, states, parents in _iter_levels(events[:-1]):
        if not len(event_indices):
            continue
        state_codes, _ = pd.factorize(states, size_hint=1024)
        unique_indices, counts = _sum_by_key(
            state_codes * len(vocabulary) + token_codes[event_indices],
            events[-1][event_indices],
        )
        tokens, words = events[:2].take(event_indices[unique_indices], axis=1)
        rows = np.stack(
            [tokens, states[unique_indices], parents[unique_indices], words, counts]
        )
        starts = run_starts(rows[1])
        is_root = rows[1] == ROOT
        is_testable = (np.maximum.reduceat(counts, starts) >= _MIN_TESTED_COUNT) | (
            growth.min_divergence <= 0
        )
        is_candidate = is_testable & (
            np.add.reduceat(counts, starts) >= growth.min_count
        )
        keep_mask = np.repeat(
            is_candidate | (layout.spread(rows[3][starts]) > 1),
            np.diff(starts, append=len(counts)),
        )
        yield list(
            rows.compress(is_root | keep_mask & (counts > 1), axis=1).view(np.int64)
        )
        singletons = (
            rows[1:4]
            .compress(~is_root & keep_mask & (counts == 1), axis=1)
            .view(np.int64)
        )
        starts = run_starts(singletons[0])
        yield pa.nulls(len(starts), pa.int64()), *singletons.take(
            starts, axis=1
        ), np.diff(starts, append=singletons.shape[1])


def _filter_divergent_contexts(
    counts: DataFrame, candidates: DataFrame, growth: TreeConfig
) -> DataFrame:
    """Return the frequent candidates that pass a G-test against their parent. Rare tokens are pooled into one cell."""
    testable = counts.filter(F.col("count") >= _MIN_TESTED_COUNT)
    parent_counts = testable.select(
        "token", F.col("state").alias("parent"), F.col("count").alias("above")
    )
    cells_by_state = join_skewed(
        testable.filter(F.col("state") != ROOT), parent_counts, ["token", "parent"]
    ).groupBy("state")
    state_stats = cells_by_state.agg(
        F.count("*").alias("freedom"),
        F.sum("count").alias("seen"),
        F.sum("above").alias("seen_above"),
        F.sum(F.col("count") * F.log(F.col("count") / F.col("above"))).alias(
            "evidence"
        ),
    )
    total = F.col("total")
    parent_total = F.col("total_above")
    dof = F.col("freedom")
    frequent = candidates.filter((F.col("state") != ROOT) & (total >= growth.min_count))
    parents = candidates.select(
        F.col("state").alias("parent"), total.alias("total_above")
    )
    test_inputs = (
        join_skewed(frequent, parents, ["parent"])
        .join(state_stats, "state", "left")
        .fillna(0)
    )
    pooled_count = total - F.col("seen")
    parent_pooled_count = F.greatest(parent_total - F.col("seen_above"), F.lit(1))
    log_ratio_sum = F.col("evidence") + pooled_count * F.log(
        F.greatest(pooled_count, F.lit(1)) / parent_pooled_count
    )
    divergence = log_ratio_sum / total + F.log(parent_total / total)
    is_significant = 2 * total * divergence >= dof + growth.significance * F.sqrt(
        2 * dof
    )
    return test_inputs.filter(
        is_significant & (divergence >= growth.min_divergence)
    ).select(candidates.columns)


def _pack_model(model: LanguageModel) -> DataFrame:
    """Serialize the model as (key, count, distinct tokens) entries, replicating each state to all of its shards."""
    layout = model.layout

    def partition_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            states, words, tokens, *stats = (
                column.to_numpy().view(np.uint64) for column in batch
            )
            entries = np.stack([extend(states, tokens), *stats])
            replica_counts = np.where(
                tokens == _NUMERIC_TOKEN, layout.value.spread(words).view(np.int64), 1
            )
            replicas = Ragged.of(
                np.repeat(np.arange(len(tokens)), replica_counts), replica_counts
            )
            words = words[replicas.values]
            tokens = tokens[replicas.values]
            replica_shards = layout.value.shard(words, replicas.places.view(np.uint64))
            shards = np.where(
                tokens == _NUMERIC_TOKEN,
                replica_shards,
                layout.value.home(words, tokens),
            )
            order = np.argsort(shards, kind="stable")
            yield parcels.pack_by_destination(
                shards[order], entries.take(replicas.values[order], axis=1)
            )

    counts = model.next_tokens.select(
        "state", "word", "token", "count", F.lit(0).alias("distinct")
    )
    state_stats = model.states.select(
        "state", "word", F.lit(_NUMERIC_TOKEN), "total", "distinct"
    )
    return map_batches(counts.union(state_stats), partition_entries, _PARCELS_SCHEMA)


def _lookup_counts(parts: Batches) -> Iterator[Columns]:
    """Load a shard's model entries, which sort first because their chunk is null, then serve the lookup requests.

    Each response holds the token's count in a state, and that state's total and distinct token counts.
    """
    entries, index = [], None
    for batch in split_batches(parts, _PIECE_BYTES, "parcel"):
        model_rows = batch[: batch["chunk"].null_count]
        request_rows = batch[batch["chunk"].null_count :]
        if index is None:
            entries.extend(parcels.unpack(model_rows["parcel"]))
            if not len(request_rows):
                continue
            # Missing keys get index -1, so append a zero entry to give them a count of 0.
            entries = np.concatenate([*entries, np.zeros((3, 1), np.uint64)], axis=1)
            index = pd.Index(entries[0, :-1])
        requests = list(parcels.unpack(request_rows["parcel"]))
        events = np.concatenate(requests, axis=1)
        offsets = _response_offsets(events)
        responses = np.empty((3, offsets[-1]), np.uint64)
        for level, (event_indices, states, _) in enumerate(_iter_levels(events)):
            positions = offsets.take(event_indices) + max(level - 1, 0)
            starts = run_starts(states)
            responses[0][positions] = entries[1].take(
                index.get_indexer(extend(states, events[0].take(event_indices)))
            )
            state_stats = entries[1:].take(
                index.get_indexer(extend(states.take(starts), _NUMERIC_TOKEN)), axis=1
            )
            responses[1][positions], responses[2][positions] = np.repeat(
                state_stats, np.diff(starts, append=len(positions)), axis=1
            )
        boundaries = offsets[
            np.cumsum([0, *(request.shape[1] for request in requests)])
        ]
        yield request_rows["shard"], parcels.pack(responses, boundaries), request_rows[
            "chunk"
        ]


def _score_chunk(
    chunk: pa.Table, events: _Events, packed_responses: pa.Table
) -> pa.Table:
    offsets = _response_offsets(events.distinct)
    tokens = Ragged.of(events.at_root, events.lengths)
    del events.distinct  # Free memory before allocating the responses
    responses = np.empty((3, offsets[-1]), np.int64)
    end = 0
    for shard_responses in parcels.unpack(packed_responses.sort_by("shard")["parcel"]):
        start, end = end, end + shard_responses.shape[1]
        responses[:, start:end] = shard_responses
    if end != offsets[-1]:
        raise RuntimeError("the texts changed while they were being scored")
    root_counts, (_, total, distinct) = (
        responses[0][offsets[events.at_root]],
        responses[:, offsets[events.at_root[0]]],
    )
    probs = (root_counts + ROOT_PSEUDO_COUNT) / (
        total + ROOT_PSEUDO_COUNT * (distinct + 1)
    )
    metrics = [
        tokens.lengths,
        tokens.sums(root_counts > 0),
        tokens.sums(np.log10(probs)),
    ]
    for start in range(0, len(events.below), _PIECE_TOKENS):
        positions, event_indices = (
            column[start : start + _PIECE_TOKENS]
            for column in (events.positions, events.below)
        )
        _refine_probabilities(
            probs,
            positions,
            responses,
            offsets[event_indices],
            offsets[event_indices + 1],
        )
    column_names = ["doc_id", "version", "n_tokens", "n_known", "base_score", "score"]
    return pa.table(
        [chunk["doc_id"], chunk["version"], *metrics, tokens.sums(np.log10(probs))],
        column_names,
    )


def _refine_probabilities(
    probs: np.ndarray,
    positions: np.ndarray,
    responses: np.ndarray,
    offsets: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Update ``probs`` in place at ``positions``, level by level, using the responses from ``offsets`` up to ``ends``."""
    while len(positions):
        # A Bloom filter false positive is not a state, so its total is zero and the probability is unchanged.
        (counts, totals, distinct), parent_probs = (
            responses.take(offsets, axis=1),
            probs[positions],
        )
        probs[positions] = np.divide(
            np.maximum(counts - 1, 0) + distinct * parent_probs,
            totals,
            out=parent_probs,
            where=totals > 0,
        )
        active = np.flatnonzero(offsets + 1 < ends)
        positions = positions[active]
        offsets = offsets[active] + 1
        ends = ends[active]

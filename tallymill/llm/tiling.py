"""Greedy string tiling of two token sequences using running Karp-Rabin matching.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
_FIRST_SEARCH_LENGTH = 16

Tokens = list[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_match`` tokens, greedily selecting the longest first.

    Ties are broken by the earliest start in ``item``, then in ``text``. None never matches, so it is also
    used to mark tokens that are already covered by a tile.
    """
    item, text, tiles = list(item), list(text), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-length, i, t)
            for i, t, length in _maximal_matches(item, text, search_length)
        )
        while queue:
            neg_length, i, t = heapq.heappop(queue)
            match = Tile(i, t, -neg_length)
            remaining_runs = [
                run
                for run in _unmarked_runs(item, text, match)
                if run.length >= search_length
            ]
            if remaining_runs == [match]:
                item[i : i + match.length] = text[t : t + match.length] = [
                    None
                ] * match.length
                tiles.append(match)
            else:
                for run in remaining_runs:
                    heapq.heappush(queue, (-run.length, run.item_start, run.text_start))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _maximal_matches(item: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended in either direction."""

    def tokens_match(i: int, t: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= t < len(text)
            and item[i] is not None
            and item[i] == text[t]
        )

    starts_by_hash = defaultdict(list)
    for i, fingerprint in _rolling_hashes(item, min_length):
        starts_by_hash[fingerprint].append(i)
    for t, fingerprint in _rolling_hashes(text, min_length) if starts_by_hash else ():
        for i in starts_by_hash.get(fingerprint, ()):
            if not tokens_match(i - 1, t - 1):
                length = 0
                while tokens_match(i + length, t + length):
                    length += 1
                if length >= min_length:
                    yield Tile(i, t, length)


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of unmarked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    fingerprint = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            fingerprint = run_length = 0
            continue
        run_length += 1
        fingerprint = (
            fingerprint * _BASE
            + token
            - (base_power * tokens[end - width] if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, fingerprint


def _unmarked_runs(item: Tokens, text: Tokens, match: Tile) -> Iterator[Tile]:
    """Yield the segments of a match that are still unmarked in both sequences."""
    i, t, length = match
    for is_unmarked, run in groupby(
        range(length), lambda k: item[i + k] is not None and text[t + k] is not None
    ):
        if is_unmarked:
            offsets = list(run)
            yield Tile(i + offsets[0], t + offsets[0], len(offsets))

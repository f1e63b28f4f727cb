"""Synthetic text data for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "word",
    "Two words",
    "It's 3.14, they'll say; isn't it?  \n\n  Yes!\r\n",
    "Ünïcode ΟΔΟΣ İstanbul straße 中文 テキスト 🙂🙂 é ́x no break em \x00 \x1c \x85 ࢏",
    "<|endoftext|> <|ENDOFTEXT|>.",
    "x" * 5_000,
    "la " * 3_000,
    "1234567890" * 700,
]
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "version",
    "count",
    "chunk",
    "words",
    "lines",
    "score",
    "spans",
    "ids",
    "kept",
    "seeds",
    "content",
    "a.b",
)


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words from the given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "ch",
        "de",
        "er",
        "é",
        "ing",
        "ly",
        "on",
        "re",
        "st",
        "th",
        "tion",
        "ü",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000)], first_id))
    return [
        *rows,
        *[(8_000, prose(2, 40))] * 2,
        (8_001, prose(3, 40)),
        (8_001, prose(4, 30)),
        (None, prose(5, 30)),
        (None, None),
    ]


def make_documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    columns = ["doc_id", "text", "lang", "source"]
    df = make_df(
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [dict(zip(columns, row)) for row in rows],
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words, as a pure-Python reference for the operators' tokenization."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )

"""Compact fingerprints for detecting changes to a set of rows."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate the columns into a checksum string that counts duplicate rows and ignores row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    )


def combine_fingerprints(fingerprints: Iterable[str]) -> str:
    """Combine the fingerprints of disjoint groups into the ``fingerprint`` of all their rows."""
    counts_and_sums = zip(
        *(map(int, text.split(":")) for text in fingerprints), strict=True
    )
    return ":".join(str(sum(values)) for values in counts_and_sums) or "0"


def source_file_id() -> Column:
    """Hash the path, size and modification time of a row's source file, without reading its contents."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def make_write_label(*parts: object) -> str:
    """Build a deterministic write label from the given values."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]

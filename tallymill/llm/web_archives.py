"""Write ZIP-packaged web archives and read them by byte range without extraction.

A package follows the WACZ layout: WARC files stored without ZIP compression under ``archive/``, each record
gzipped individually, CDXJ indexes under ``indexes/``, and a ``datapackage.json``. Reading has two steps.
``locate_records`` parses the ZIP directories and indexes into a DataFrame of byte ranges, which can be
filtered as usual, and ``read_records`` fetches only those ranges.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import files, warc, zip_directory
from tallymill.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    map_groups,
)
from tallymill.llm.corpus import null_to_empty
from tallymill.operators.sizing import get_shuffle_partitions
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_READ_SPLIT_BYTES = 8 << 20
_READ_AT_ONCE_BYTES = 1 << 20
_ROWS_PER_BATCH = 256
_LOCATIONS_SCHEMA = (
    "path string, offset bigint, size bigint, gzipped boolean, url string"
)
_RECORDS_SCHEMA = (
    "page_id bigint, record_type string, record_id string, url string, date string, "
    "payload binary, payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string"
)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` as packages in a new shared folder; return each ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    stored as a response record, and the others as revisit records referring to it. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and control characters and spaces in a URL are percent-encoded.
    Every row produces a record, including duplicate rows. A page with a null ID is never the target of a
    revisit. Empty input produces no packages.
    """
    df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        null_to_empty("html").alias("html"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("html", 256)))
    original_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("original")
    candidates_df = df.filter(F.octet_length("html") >= min_revisit_bytes).select(
        "content", "page_id", "url"
    )
    originals_df = (
        candidates_df.groupBy("content")
        .agg(original_page, F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    joined_df = join_skewed(
        df, materialize(originals_df, "originals"), ["content"], "left"
    ).drop("content")
    write_partition = partial(
        _write_partition,
        folder=str(folder),
        captured_at=captured_at,
        package_records=package_records,
    )
    files.write_manifest(map_batches(joined_df, write_partition, "file string"), folder)
    return files.read_manifest(pages_df.sparkSession, folder).select("path")


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return the byte range and ``url`` of every indexed record for each distinct package ``path``.

    An unindexed WARC member is returned as a single range with a null URL. Null paths are ignored.
    """

    def read_locations(batches: Batches) -> Iterator[Columns]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with files.open_random_access(path) as file:
                yield from _to_column_batches(
                    ((path, *location) for location in _iter_record_locations(file)),
                    path,
                )

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages_df), "path")
        .distinct()
    )
    return map_batches(paths_df, read_locations, _LOCATIONS_SCHEMA)


def read_records(locations_df: DataFrame) -> DataFrame:
    """Read the records in the given byte ranges.

    Large packages are split across tasks, and each split is read in ascending offset order.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for a revisit
    record, whose ``payload`` is null. ``page_id`` and ``refers_to`` are null in archives written by other
    tools. The read fails on a corrupt record or a payload that does not match its declared digest.
    """

    def read_splits(splits: Batches) -> Iterator[Columns]:
        for split in splits:
            path = split["path"][0].as_py()
            with files.open_random_access(path) as file:
                locations = zip(
                    *(
                        split[name].to_pylist()
                        for name in ("offset", "size", "gzipped")
                    ),
                    strict=True,
                )
                records = chain.from_iterable(
                    _read_records_at(file, *location) for location in locations
                )
                yield from _to_column_batches(map(_record_to_row, records), path)

    split_key = F.xxhash64("path", F.floor(F.col("offset") / _READ_SPLIT_BYTES))
    ranges_df = locations_df.select(
        split_key.alias("split"), "path", "offset", "size", "gzipped"
    )
    return map_groups(
        ranges_df,
        "split",
        read_splits,
        _RECORDS_SCHEMA,
        order=["offset"],
        tasks=get_shuffle_partitions(ranges_df),
    )


def _write_partition(
    batches: Batches, folder: str, captured_at: datetime, package_records: int
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, column="html")
    )
    for first_page in pages:
        filename, file = files.create(folder, ".wacz")
        with file, zipfile.ZipFile(file, "w") as package:
            _write_package(
                package,
                chain([first_page], islice(pages, package_records - 1)),
                captured_at,
            )
        yield [[filename]]


def _write_package(
    package: zipfile.ZipFile, pages: Iterable[dict], captured_at: datetime
) -> None:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, offset, checksum = [], 0, hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for page in pages:
            record, url = gzip.compress(
                _format_page_record(page, warc_date), compresslevel=1, mtime=0
            ), _safe_url(page["url"])
            location = {
                "url": url,
                "filename": basename(_ARCHIVE),
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {cdx_timestamp} {json.dumps(location)}\n"
            )
            offset += archive.write(record)
            checksum.update(record)
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, compresslevel=1)
    resources = [
        {
            "name": basename(path),
            "path": path,
            "hash": f"sha256:{sha256.hexdigest()}",
            "bytes": size,
        }
        for path, sha256, size in (
            (_ARCHIVE, checksum, offset),
            (_INDEX, hashlib.sha256(index), len(index)),
        )
    ]
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": warc_date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(metadata))


def _format_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["html"].encode()
    original = page["original"]
    digest = warc.digest(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]

    def make_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {target_page['url']} {warc_date} {digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _safe_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": _safe_url(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc.format_record(
        warc_headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _safe_url(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _surt_key(url: str) -> str:
    """The form in which indexes order URLs: ``https://www.example.org/a`` is ``org,example)/a``."""
    match = re.match(
        r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)/?([^#]*)", url.lower()
    )
    return (
        f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
        if match
        else url.lower()
    )


def _iter_record_locations(
    file: pa.NativeFile,
) -> Iterator[tuple[int, int, bool, str | None]]:
    members = zip_directory.list_members(file)
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if any(archive.method != zip_directory.STORED for archive in archives):
        raise ValueError(
            "a WARC member is compressed by ZIP, so its records cannot be read in place"
        )
    archives_by_name = {
        name: archive
        for archive in archives
        for name in (basename(archive.name), archive.name)
    }
    indexed_archives = set()
    for index in (
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ):
        for line in zip_directory.iter_lines(file, index):
            if line.rstrip().endswith(b"}") and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[2])
                archive, offset, size = (
                    archives_by_name.get(entry["filename"]),
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if archive is None or not 0 <= offset <= offset + size <= archive.size:
                    raise ValueError(f"the index points outside {entry['filename']}")
                indexed_archives.add(archive)
                yield archive.offset + offset, size, archive.name.endswith(
                    ".gz"
                ), entry.get("url")
    for archive in archives:
        if archive not in indexed_archives:
            yield archive.offset, archive.size, archive.name.endswith(".gz"), None


def _read_records_at(
    file: pa.NativeFile, offset: int, size: int, gzipped: bool
) -> Iterator[warc.Record]:
    if size <= _READ_AT_ONCE_BYTES:
        data = file.read_at(size, offset)
        return warc.parse_records(
            io.BytesIO(gzip.decompress(data) if gzipped else data)
        )
    stream = io.BufferedReader(
        zip_directory.ByteRange(file, offset, size), _READ_AT_ONCE_BYTES
    )
    return warc.parse_records(gzip.GzipFile(fileobj=stream) if gzipped else stream)


def _record_to_row(record: warc.Record) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    get_header = record.fields.get
    algorithm, _, expected_digest = (
        get_header("warc-payload-digest", "").upper().partition(":")
    )
    expected_digest = (
        expected_digest if algorithm == "SHA1" and len(expected_digest) == 32 else None
    )
    if get_header("warc-type") == "revisit":
        payload = None
        size = parse_int(record.http_fields.get("content-length"))
        digest = expected_digest
    else:
        payload = record.payload
        size = len(record.payload)
        digest = warc.digest(record.payload)
        can_verify_digest = (
            "transfer-encoding" not in record.http_fields
            and get_header("warc-truncated") is None
        )
        if can_verify_digest and expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {get_header('warc-record-id')} does not match its digest"
            )
    metadata = map(
        get_header, ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
    )
    refers_to = parse_int(get_header("refers-to-page-id")), get_header("warc-refers-to")
    return (
        parse_int(get_header("page-id")),
        *metadata,
        payload,
        size,
        digest,
        *refers_to,
    )


def _to_column_batches(rows: Iterator[tuple], path: str) -> Iterator[Columns]:
    """Convert rows to columnar batches, adding the package path to errors caused by corrupt data."""
    try:
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield zip(*batch, strict=True)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise ValueError(f"{path}: {exc}") from exc

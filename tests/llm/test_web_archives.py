"""All pages and archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallymill.definitions import load_definition
from tallymill.llm import jobs, warc, zip_directory
from tallymill.llm.web_archives import locate_records, read_records, write_packages
from tests.llm.samples import CONFLICTING_COLUMNS, prose
from tests.support import assert_data_equal, make_df, sort_rows, query, values

FIXED_TIMESTAMP = datetime(2022, 9, 6)


def make_pages(rows):
    df = make_df("page_id bigint, url string, html string", rows)
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "original")}
    )


def read(*paths):
    return read_records(
        locate_records(
            make_df("path string", [(path and str(path),) for path in paths])
        )
    )


def make_resource_record(payload, **headers):
    return warc.format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "http://example.org/", **headers},
        payload,
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_list_members_ignores_zip_signature_in_comment(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {"empty": b"", "archive/é.warc": b"PK\5\6" * 50, "small": b"abc"}
    with zipfile.ZipFile(data := io.BytesIO(), "w") as package:
        for name, content in contents.items():
            package.writestr(name, content)
        package.comment = b"PK\5\6" + b"\xff" * 30
    assert (b"PK\6\6" in data.getvalue()) == zip64
    file = pa.BufferReader(data.getvalue())
    assert {
        m.name: file.read_at(m.size, m.offset) for m in zip_directory.list_members(file)
    } == contents
    for truncated in (data.getvalue()[:-60], b"", b"PK\5\6"):
        with pytest.raises(ValueError):
            zip_directory.list_members(pa.BufferReader(truncated))


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    tmp_path, either_size
):
    warc_like_html = "<p>é🙂</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        *((n, f"http://example.org/{n}", "hot") for n in range(100, 300)),
        *((n, f"http://example.org/{n}", prose(n, 30)) for n in range(300, 400)),
        *[
            (1, None, None),
            (2, "", ""),
            (3, "http://a/\r\nWARC-Type: x y", warc_like_html),
            (4, "http://b/é", warc_like_html),
        ],
        *[
            (5, "http://c/", "twice"),
            (5, "http://c/", "twice"),
            (None, "http://d/", "hot"),
            (None, "http://e/", "own"),
        ],
        (6, "http://long/", prose(0, 200_000)),
    ]
    original_ids = {"hot": 100, "": 1, warc_like_html: 3}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = original_ids.get(html or "", page_id)
        record = (
            ("response", payload, None)
            if original_id == page_id
            else ("revisit", None, original_id)
        )
        expected.append(
            (
                page_id,
                *record,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            )
        )
    records = read_records(
        locate_records(
            write_packages(
                make_pages(rows), str(tmp_path), FIXED_TIMESTAMP, package_records=40
            )
        )
    )
    columns = (
        "page_id",
        "record_type",
        "payload",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert values(records, *columns) == sort_rows(expected)


def test_packages_follow_wacz_format_and_support_random_access(tmp_path):
    rows = [
        (1, "https://www.example.org/a", "tiny"),
        (2, "http://b.example.org/b c", "tiny"),
        (3, None, "large"),
        (4, None, "large"),
    ]
    packages = write_packages(
        make_pages(rows).coalesce(1),
        str(tmp_path),
        FIXED_TIMESTAMP,
        min_revisit_bytes=5,
    )
    with zipfile.ZipFile(packages.first().path) as package:
        assert (
            package.testzip() is None
            and gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"revisit\r\n"
            )
            == 1
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
        assert b"\norg,example)/a 20220906000000 " in package.read("indexes/index.cdxj")
    locations = locate_records(packages).filter(
        F.col("url") == "http://b.example.org/b%20c"
    )
    assert values(read_records(locations), "page_id", "payload") == [(2, b"tiny")]


def test_reads_third_party_package_with_gzipped_index_and_unindexed_member(tmp_path):
    records = [
        gzip.compress(make_resource_record(payload)) for payload in (b"one", b"two")
    ]
    index_entries = [
        {
            "filename": "a.warc.gz",
            "offset": str(n * len(records[0])),
            "length": len(records[n]),
        }
        for n in (0, 1)
    ]
    with zipfile.ZipFile(path := tmp_path / "foreign.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(records))
        package.writestr(
            "archive/b.warc",
            make_resource_record(b"three") + make_resource_record(b"four"),
        )
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(
                gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode())
                for entry in index_entries
            ),
        )
    assert values(read(path, path, None), "page_id", "payload") == [
        (None, p) for p in (b"four", b"one", b"three", b"two")
    ]


@pytest.mark.parametrize(
    ("content", "method", "complaint"),
    [
        (
            make_resource_record(
                b"x", **{"WARC-Payload-Digest": f"sha1:{warc.digest(b'y')}"}
            ),
            zipfile.ZIP_STORED,
            "does not match",
        ),
        (make_resource_record(b"some payload")[:-9], zipfile.ZIP_STORED, "cut off"),
        (make_resource_record(b"x"), zipfile.ZIP_DEFLATED, "in place"),
    ],
)
def test_invalid_package_raises_error_with_file_name(
    tmp_path, content, method, complaint
):
    with zipfile.ZipFile(path := tmp_path / "damaged.wacz", "w") as package:
        package.writestr("archive/a.warc", content, method)
    with pytest.raises(PythonException, match=f"damaged.wacz.*{complaint}"):
        read(path).collect()


def test_empty_input_returns_no_records(tmp_path):
    assert (
        read_records(
            locate_records(
                write_packages(make_pages([]), str(tmp_path), FIXED_TIMESTAMP)
            )
        ).collect()
        == []
    )


def test_job_matches_sql_definition(spark, sample):
    assert_data_equal(
        jobs.archive_pages(spark, sample),
        query(sample, load_definition("archived_pages")),
    )

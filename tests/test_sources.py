import json
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.sources import workspace
from tallymill.sources.archive import ResponseArchive
from tallymill.sources.tables import Table
from tallymill.sources.warehouse import Inputs, InvalidInputError
from tests.support import (
    assert_data_equal,
    append_input_file,
    make_df,
    get_physical_plan,
    table,
    values,
)


def make_january_df(*rows: tuple[int, str]):
    return make_df(
        "day date, note string", [(date(2022, 1, day), note) for day, note in rows]
    )


def collect_day_notes(df) -> list[tuple]:
    return values(df.select(F.day("day"), "note"))


class TestTable:
    def test_replace_can_read_from_target_and_retains_previous_version(
        self, spark, tmp_path
    ):
        target = Table(spark, tmp_path)
        target.replace(make_january_df((1, "a")))
        target.replace(target.read().withColumn("note", F.upper("note")))
        assert collect_day_notes(Table(spark, tmp_path).read()) == [(1, "A")]
        assert collect_day_notes(Table(spark, tmp_path).read(as_of=1)) == [(1, "a")]

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        target = Table(spark, tmp_path)
        target.replace(spark.range(3))
        failing_df = spark.range(100).select(
            F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("stop"))
        )
        with pytest.raises(PySparkException):
            target.replace(failing_df.toDF("id"))
        assert target.read().count() == 3
        assert target.replace(spark.range(5)).count() == 5

    def test_files_without_success_marker_are_ignored(self, spark, tmp_path):
        Table(spark, tmp_path).replace(make_january_df((1, "kept")))
        no_marker_writer = make_january_df((2, "half")).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        no_marker_writer.parquet(str(tmp_path / "000002-full--night"))
        target = Table(spark, tmp_path)
        assert collect_day_notes(target.read()) == [(1, "kept")]
        assert collect_day_notes(
            target.replace(make_january_df((2, "whole")), "night")
        ) == [(2, "whole")]

    def test_append_resolves_columns_by_name_and_is_idempotent_per_label(
        self, spark, tmp_path
    ):
        target = Table(spark, tmp_path)
        target.append(make_january_df((1, "a")))
        for _ in range(2):
            target.append(make_january_df((2, "b")).select("note", "day"), "batch-1")
        assert collect_day_notes(
            target.append(make_january_df((3, "c")).drop("note"))
        ) == [(1, "a"), (2, "b"), (3, None)]

    def test_rewrite_days_writes_only_given_date_range(self, spark, tmp_path):
        target = Table(spark, tmp_path)
        date_range = DateRange(date(2022, 1, 2), date(2022, 1, 3))
        target.replace(make_january_df((1, "old"), (2, "old"), (3, "old"), (4, "old")))
        for note in "new", "newer":
            target.rewrite_days(
                make_january_df((1, "ignored"), (2, note)), "day", date_range
            )
        target.append(make_january_df((3, "late")))
        assert collect_day_notes(Table(spark, tmp_path).read()) == [
            (1, "old"),
            (2, "newer"),
            (3, "late"),
            (4, "old"),
        ]
        assert (
            spark.read.parquet(str(tmp_path / target.live_versions()[1].folder)).count()
            == 1
        )

    def test_upsert_keeps_latest_row_per_key_including_null_key(self, spark, tmp_path):
        target = Table(spark, tmp_path / "7-up")
        for rows in (
            [(1, "a"), (2, "a"), (None, "a")],
            [(2, "b"), (3, "b")],
            [(3, "c"), (None, "c")],
        ):
            target.upsert(make_df("id int, note string", rows), ["id"])
        assert values(Table(spark, target.path).read()) == [
            (None, "c"),
            (1, "a"),
            (2, "b"),
            (3, "c"),
        ]

    def test_table_is_fragmented_when_deltas_outgrow_base(self, spark, tmp_path):
        target = Table(spark, tmp_path)
        target.replace(spark.range(10_000))
        target.upsert(spark.range(10), ["id"])
        assert not target.is_fragmented()
        target.upsert(spark.range(10_000), ["id"])
        assert target.is_fragmented()

    def test_missing_table_and_invalid_label_raise_errors(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            Table(spark, tmp_path / "none").read()
        with pytest.raises(ValueError, match="label"):
            Table(spark, tmp_path).replace(spark.range(1), "../up")


class TestInputs:
    def test_date_filter_prunes_partitions(self, spark, tmp_path):
        stats_df = table(
            "product_stats",
            [{"product_id": "p", "extraction_date": f"2022-01-0{n}"} for n in (1, 2)],
        )
        stats_df.write.partitionBy("extraction_date").parquet(
            str(tmp_path / "product_stats.parquet")
        )
        Inputs(spark, tmp_path).validate(["product_stats"])
        filtered_df = (
            Inputs(spark, tmp_path)
            .read("product_stats")
            .filter("extraction_date = DATE '2022-01-02'")
        )
        assert filtered_df.count() == 1
        assert "PartitionFilters: [isnotnull(extraction_date" in get_physical_plan(
            filtered_df
        )

    @pytest.mark.parametrize(
        ("rows", "complaint"),
        [
            ([{"store_id": "1"}, {"store_id": "1"}], "repeats its key"),
            ([{"store_id": None}], "has nulls"),
            (
                pa.table({"store_id": [1]}),
                "store_id is bigint but should be string.*brand is missing",
            ),
        ],
    )
    def test_validate(self, spark, tmp_path, rows, complaint):
        append_input_file(tmp_path, "stores", rows)
        with pytest.raises(InvalidInputError, match=complaint):
            Inputs(spark, tmp_path).validate(["stores"])


class TestWorkspace:
    @staticmethod
    def cluster(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    def test_uses_configured_checkpoint_dir(self):
        assert workspace.new_temp_path(
            self.cluster({"spark.checkpoint.dir": "/shared"}), "x"
        ).startswith("/shared/")

    def test_cluster_requires_shared_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(self.cluster({}))


def make_response(response_id: int, run_date: str, **overrides) -> dict:
    """A response made up for the test."""
    fetched_at = "2022-03-13T02:30:00.000001"
    return {
        "response_id": response_id,
        "product_id": "p",
        "run_date": run_date,
        "fetched_at": fetched_at,
        **overrides,
    }


class TestArchive:
    def test_round_trip_and_idempotent_append(self, spark, tmp_path):
        first_response = make_response(
            1, "2022-01-01", payload='a "quote", a \\ and\n好 🎁 \x00', http_status=200
        )
        later_responses = [
            make_response(2, "2022-01-01", page_num=3, payload=""),
            make_response(3, "2022-01-02"),
        ]
        archive = ResponseArchive(spark, tmp_path / "archive")
        assert archive.read().count() == 0
        for rows in (
            [first_response, first_response],
            [first_response, *later_responses],
            later_responses,
            [],
        ):
            archive.append(table("review_responses", rows))
        expected_df = table("review_responses", [first_response, *later_responses])
        assert_data_equal(archive.read().select(expected_df.columns), expected_df)
        assert values(archive.read(date(2022, 1, 2)), "response_id", "run_date") == [
            (3, date(2022, 1, 2))
        ]
        assert archive.read(date(2022, 1, 3)).count() == 0

    def test_reads_json_arrays_and_json_lines_and_reports_corrupt_records(
        self, spark, tmp_path
    ):
        rows = [make_response(n, "2022-01-01") for n in range(8)]
        archive = ResponseArchive(spark, tmp_path)
        archive.append(table("review_responses", rows[6:]))
        partition_dir = tmp_path / "run_date=2022-01-01"
        (partition_dir / "indented.json").write_text(json.dumps(rows[:2], indent=2))
        (partition_dir / "compact.json").write_text(json.dumps(rows[2:4]))
        # The middle line is deliberately corrupted for the test.
        (partition_dir / "lines.json").write_text(
            "\n".join([json.dumps(rows[4]), '{"respon', json.dumps(rows[5:6]), ""])
        )
        archive.append(table("review_responses", rows))
        for archived_df in archive.read(), archive.read(date(2022, 1, 1)):
            assert values(archived_df, "response_id", "run_date") == [
                (n, date(2022, 1, 1)) for n in range(8)
            ]
        assert [
            (path.rpartition("/")[2], count)
            for path, count in values(archive.unreadable())
        ] == [("lines.json", 1)]

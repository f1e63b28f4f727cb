from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.operators import mutations
from tests.support import make_df, values

COLUMNS = "id int, a int, b string"


@pytest.fixture
def target():
    return make_df(
        COLUMNS,
        [(None, 0, "no key"), (1, 10, "one"), (2, None, "two"), (3, 30, "three")],
    )


@pytest.fixture
def source():
    return make_df(COLUMNS, [(1, None, "new one"), (2, 21, "new two"), (4, 40, "four")])


def test_update_from_overwrites_with_nulls_and_does_not_insert(target, source):
    updated = mutations.update_from(target, source, ["id"], ["a"])
    assert values(updated) == [
        (None, 0, "no key"),
        (1, None, "one"),
        (2, 21, "two"),
        (3, 30, "three"),
    ]


def test_fill_from_updates_only_where_target_guard_is_null_and_is_idempotent(
    target, source
):
    filled = mutations.fill_from(target, source, ["id"], ["a", "b"], guard="a")
    assert values(filled) == [
        (None, 0, "no key"),
        (1, 10, "one"),
        (2, 21, "new two"),
        (3, 30, "three"),
    ]
    assert values(
        mutations.fill_from(filled, source, ["id"], ["a", "b"], guard="a")
    ) == values(filled)


def test_upsert_updates_only_listed_columns_and_is_idempotent(target, source):
    merged = mutations.upsert(target, source, ["id"], ["a"])
    assert values(merged) == [
        (None, 0, "no key", "kept"),
        (1, None, "one", "updated"),
        (2, 21, "two", "updated"),
        (3, 30, "three", "kept"),
        (4, 40, "four", "inserted"),
    ]
    updated_target = merged.drop("action")
    assert values(
        mutations.upsert(updated_target, source, ["id"], ["a"]).drop("action")
    ) == values(updated_target)


@pytest.mark.parametrize("merge", [mutations.update_from, mutations.upsert])
def test_rejects_duplicate_source_keys(target, source, merge):
    with pytest.raises(PySparkException, match="repeats the key"):
        merge(target, source.union(source), ["id"], ["a"]).collect()


def test_update_where_evaluates_assignments_against_original_row(target):
    swapped = mutations.update_where(
        target, F.col("a") > 10, {"id": F.col("a"), "a": F.col("id")}
    )
    assert values(swapped, "id", "a") == [(None, 0), (1, 10), (2, None), (30, 3)]


def test_delete_where_keeps_rows_when_condition_is_null(target):
    assert values(mutations.delete_where(target, F.col("a") >= 10), "b") == [
        ("no key",),
        ("two",),
    ]


def test_replace_range_is_inclusive_and_matches_columns_by_name():
    existing = make_df(
        "day date, origin string",
        [(None, "old")] + [(date(2022, 1, day), "old") for day in range(1, 6)],
    )
    incoming = make_df(
        "origin string, day date", [("new", date(2022, 1, day)) for day in (1, 2, 2, 4)]
    )
    replaced = mutations.replace_range(
        existing, incoming, "day", DateRange(date(2022, 1, 2), date(2022, 1, 4))
    )
    assert values(replaced.select(F.day("day"), "origin")) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
        (2, "new"),
        (4, "new"),
        (5, "old"),
    ]


def test_align_columns_fills_missing_and_rejects_unknown_columns(target):
    assert values(
        mutations.align_columns(make_df("b string", [("x",)]), target.schema)
    ) == [(None, None, "x")]
    with pytest.raises(ValueError, match="no column c"):
        mutations.align_columns(make_df("c int", []), target.schema)

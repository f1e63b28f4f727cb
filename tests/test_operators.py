"""Test operators against brute-force results on data with nulls, ties and one heavily skewed key."""

import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators import (
    components,
    dedupe,
    ranking,
    reshape,
    series,
    sizing,
    skew,
)
from tests.support import (
    assert_data_equal,
    make_df,
    sort_rows,
    get_physical_plan,
    settings,
    values,
)

COLUMNS = "id int, key string, amount bigint"


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 20 + [f"k{n}" for n in range(70)]
    amounts = (
        [None] * 20 + [0] * 20 + list(range(-30, 30)) + list(range(10**17, 10**17 + 20))
    )
    return [(n, rng.choice(keys), rng.choice(amounts)) for n in range(3000)]


@pytest.fixture
def rows(records) -> DataFrame:
    return make_df(COLUMNS, records).repartition(8, "id")


def brute_force_ranks(records: list[tuple], nulls_first: bool) -> list[tuple]:
    sorted_amounts_by_key = {}
    for key in {key for _, key, _ in records}:
        amounts = {amount for _, row_key, amount in records if row_key == key}
        non_nulls = sorted(amounts - {None}, reverse=True)
        nulls = list(amounts & {None})
        sorted_amounts_by_key[key] = (
            nulls + non_nulls if nulls_first else non_nulls + nulls
        )
    return [
        (n, key, amount, sorted_amounts_by_key[key].index(amount) + 1)
        for n, key, amount in records
    ]


@pytest.mark.parametrize("nulls_first", [True, False])
def test_dense_rank(rows, records, either_size, nulls_first):
    ranked_df = ranking.dense_rank(rows, ["key"], "amount", nulls_first=nulls_first)
    assert values(ranked_df) == brute_force_ranks(records, nulls_first)


@pytest.mark.parametrize("nulls_first", [True, False])
def test_top_ranks_after_prefiltering_at_finer_grain(
    rows, records, either_size, nulls_first
):
    parity_df = rows.withColumn("parity", F.col("id") % 2)
    candidates_df = ranking.prefilter_top_ranks(
        parity_df, ["key", "parity"], "amount", 3, nulls_first=nulls_first
    ).drop("parity")
    top_df = ranking.top_ranks(
        candidates_df, ["key"], "amount", 3, nulls_first=nulls_first
    )
    assert candidates_df.count() < len(records)
    assert values(top_df) == [
        row for row in brute_force_ranks(records, nulls_first) if row[-1] <= 3
    ]


def test_group_limit_is_applied_before_shuffle(rows):
    for limited_df in ranking.prefilter_top_ranks(
        rows, ["key"], "amount", 3
    ), dedupe.top_n_per_key(rows, ["key"], [F.asc("id")]):
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in get_physical_plan(limited_df).splitlines()
        )


def test_exact_median(rows, records):
    counts_df = rows.groupBy(
        "key", F.col("amount").cast("double").alias("amount")
    ).count()
    expected = {
        key: statistics.median(
            float(amount)
            for _, row_key, amount in records
            if row_key == key and amount is not None
        )
        for key in {key for _, key, _ in records}
    }
    assert (
        dict(
            values(
                ranking.exact_median(counts_df, ["key"], "amount", "count", "median")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("number", "expected"), [(1, [(1, 9), (2, 7)]), (2, [(3, 5)]), (3, [])]
)
def test_page(number, expected):
    assert (
        values(
            ranking.page(make_df("n int", [(5,), (9,), (7,)]), [-F.col("n")], number, 2)
        )
        == expected
    )


@pytest.mark.parametrize("number", [4, 54, 429, 430])
def test_deep_pagination_uses_only_overlapping_ranges(
    rows, records, monkeypatch, number
):
    monkeypatch.setattr(ranking, "MAX_SKIPPED_ROWS", 20)
    numbered_rows = enumerate(sort_rows((amount, n) for n, _, amount in records), 1)
    page_df = ranking.page(rows, [F.col("amount"), F.col("id")], number, 7)
    assert (
        values(page_df, "position", "id")
        == [(position, n) for position, (_, n) in numbered_rows][7 * (number - 1) :][:7]
    )
    assert all(
        int(limit) <= 27
        for limit in re.findall(r"limit=(\d+)", get_physical_plan(page_df))
    )


def test_deep_pagination_with_ties(monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SKIPPED_ROWS", 2)
    assert values(ranking.page(make_df("n int", [(5,)] * 20), [F.col("n")], 5, 2)) == [
        (9, 5),
        (10, 5),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_join_skewed_matches_regular_join(rows, as_if_large, how):
    lookup_df = make_df(
        "key string, label int", [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4)]
    )
    assert_data_equal(
        skew.join_skewed(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how),
    )


def test_join_skewed_rejects_full_join_and_mismatched_key_types(rows):
    with pytest.raises(ValueError, match="join type"):
        skew.join_skewed(rows, rows, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew.join_skewed(rows, make_df("id bigint", []), ["id"])


def test_group_totals_match_window_aggregation(rows, either_size):
    totals_df = skew.with_group_totals(
        rows, ["key"], {"lowest": F.min("amount"), "size": F.count("*")}
    )
    window = Window.partitionBy("key")
    assert_data_equal(
        totals_df,
        rows.withColumns(
            {"lowest": F.min("amount").over(window), "size": F.count("*").over(window)}
        ),
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: skew.with_group_totals(df, ["key"], {"count": F.count("*")}),
        lambda df: skew.join_skewed(df, df.dropna().groupBy("key").count(), ["key"]),
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, rows, as_if_large, operation):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_rows = (
            operation(rows).withColumn("task", F.spark_partition_id()).collect()
        )
    hot_rows_per_partition = Counter(
        row.task for row in result_rows if row.key == "hot"
    )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 4


def test_size_checks_use_session_broadcast_threshold(spark, sample):
    counts_df = (
        spark.read.parquet(f"{sample}/sku_stats.parquet").groupBy("edition").count()
    )
    assert sizing.is_small_input(counts_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not sizing.is_small_input(counts_df)
        assert sizing.is_small_input(sizing.materialize_if_large(counts_df))


def test_max_row_per_key_selects_whole_row_and_ranks_nulls_lowest():
    df = make_df(
        "key int, a int, b int",
        [(1, None, 9), (1, 2, None), (1, 1, 5), (2, 3, None), (2, 3, -1)],
    )
    assert values(dedupe.max_row_per_key(df, ["key"], ["a", "b"], "n")) == [
        (1, 2, None, 3),
        (2, 3, -1, 2),
    ]


def test_subtotals_preserve_null_group_and_key_uniqueness():
    sales_df = make_df(
        "key int, kind string, n int", [(1, "a", 1), (1, None, 2), (1, "all", 4)]
    )
    totals_df = reshape.with_subtotal(
        sales_df, ["key"], "kind", "all", {"n": F.sum("n")}
    )
    assert values(totals_df) == [(1, None, 2), (1, "a", 1), (1, "all", 7)]


def test_previous_or_current_value():
    monthly_df = make_df(
        "key string, period int, n int",
        [("a", 1, 5), ("a", 3, None), ("a", 4, 7), ("lone", 1, 9)],
    )
    lagged_df = monthly_df.select(
        "key", "period", series.previous_or_current_value("n", ["key"], "period")
    )
    assert values(lagged_df) == [
        ("a", 1, 5),
        ("a", 3, 5),
        ("a", 4, None),
        ("lone", 1, None),
    ]


def test_lag_period_or_current_skips_rows_in_same_period():
    monthly_df = make_df(
        "key string, period int, n int",
        [("a", 1, 5), ("a", 3, None), ("a", 4, 7), ("lone", 1, 9)] * 2,
    )
    lagged_df = monthly_df.select(
        "key", "period", series.lag_period_or_current("n", ["key"], "period")
    )
    assert values(lagged_df) == sort_rows(
        [("a", 1, 5), ("a", 3, 5), ("a", 4, None), ("lone", 1, None)] * 2
    )


def test_connected_components(either_size):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [(n, n + 1) for n in range(70)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    )
    edges += (
        [(399, n) for n in range(200, 399)]
        + [(n, n) for n in (5, 900)]
        + [(1, 0), (None, 1)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]

    component_by_node = {
        node: {node} for edge in edges for node in edge if node is not None
    }
    for src, dst in edges:
        if src is not None:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        values(components.connected_components(make_df("a int, b int", edges)))
        == expected
    )


def test_special_doubles_rank_consistently_for_small_and_large_inputs(either_size):
    amounts = [float("nan"), float("inf"), 5.0, 0.0, -0.0, -1.0, float("-inf")]
    df = make_df("id int, amount double", enumerate(amounts)).withColumns(
        {"key": F.lit(1), "weight": F.lit(1)}
    )
    assert values(ranking.dense_rank(df, ["key"], "amount"), "id", "rank") == list(
        enumerate([1, 2, 3, 4, 4, 5, 6])
    )
    assert values(
        ranking.exact_median(
            df.filter("id NOT IN (4, 6)"), ["key"], "amount", "weight", "m"
        )
    ) == [(1, 5.0)]


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_oversized_hot_key_lookup_is_not_broadcast(rows, as_if_large, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    lookup_df = make_df(
        "key string, label int", [("hot", 1), ("hot", 2), ("hot", 3), ("k1", 4)]
    )
    joined_df = skew.join_skewed(rows, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_data_equal(joined_df, rows.join(lookup_df, "key", how))

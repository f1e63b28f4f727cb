import random
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tallymill.functions import dates, numeric, statistics, text
from tests.support import make_df, values


@pytest.fixture(autouse=True)
def exact_decimals():
    with localcontext(prec=80):
        yield


def evaluate(function, schema_ddl: str, rows: list[tuple]) -> list:
    df = make_df(schema_ddl, rows)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_maps(function, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                evaluate(function, "text string", [(case,) for case in cases]),
                strict=True,
            )
        )
        == cases
    )


def test_rounded_ratio_is_exact():
    rng = random.Random(1)
    amounts = [Decimal(rng.randint(-(10**7), 10**7)).scaleb(-3) for _ in range(500)]
    pairs = [(amount, rng.choice([-8, 2, 3, 40, 997])) for amount in amounts]
    pairs += [
        (Decimal("1.005"), 1),
        (Decimal("-1.005"), 1),
        (Decimal(49_999_999), 10**10),
        (Decimal(10**24), 7),
    ]
    actual = evaluate(
        lambda a, b: numeric.rounded_ratio(a, b, 2), "a decimal(38,6), b bigint", pairs
    )
    assert actual == [
        (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]


@pytest.mark.parametrize(
    "divide",
    [
        numeric.ratio,
        numeric.percent_half_even,
        lambda a, b: numeric.rounded_ratio(a, b, 2),
    ],
)
def test_division_by_zero_or_null_returns_null(divide):
    assert (
        evaluate(divide, "a bigint, b bigint", [(1, 0), (0, 0), (None, 1), (1, None)])
        == [None] * 4
    )


def test_percent_half_even_is_exact():
    pairs = [(1, 800), (3, 800), (-1, 800), (-3, 800), (1, 3), (2, 3), (5, -8)]
    pairs += [(10**15, 8 * 10**17), (2**62, 2**63 - 1)]
    actual = evaluate(numeric.percent_half_even, "part bigint, whole bigint", pairs)
    assert actual == [
        (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        for a, b in pairs
    ]


def test_mean_money_avoids_double_rounding():
    max_amount = "99999999999999.9999"
    groups = {
        "just below half": ["0.0001"] * 10_000 + ["0"] * 10_001,
        "half": ["0.0001", "0"],
        "negative half": ["-0.0001", "0", None],
        "huge": [max_amount, max_amount],
        "unknown": [None],
    }
    df = make_df(
        "name string, amount decimal(18,4)",
        [(name, x) for name, group in groups.items() for x in group],
    )
    assert dict(values(df.groupBy("name").agg(numeric.mean_money("amount")))) == {
        "just below half": 0,
        "half": Decimal("0.0001"),
        "negative half": Decimal("-0.0001"),
        "huge": Decimal(max_amount),
        "unknown": None,
    }


def test_times_units_preserves_ten_decimal_places():
    pairs = [
        (Decimal("12.3456789012"), 7),
        (Decimal("-0.0000000001"), 3),
        (Decimal("99999.9999999999"), -(2**62)),
    ]
    assert evaluate(
        numeric.times_units, "price decimal(38,10), units bigint", pairs
    ) == [a * b for a, b in pairs]


def test_parse_number():
    invalid = dict.fromkeys(
        [
            "",
            "n/a",
            "10%",
            "1e3",
            "1.",
            ".5",
            "NaN",
            "1 0",
            "10\n",
            "\t10",
            "１０",
            "10d",
            None,
        ]
    )
    assert_maps(
        numeric.parse_number, {" 10.50 ": 10.5, "-3": -3.0, "+007": 7.0, **invalid}
    )


def test_parse_id_accepts_only_canonical_integers():
    invalid = dict.fromkeys(
        ["012", " 12", "12 ", "12.0", "+12", "-0", "", "x", "9" * 20, None]
    )
    assert_maps(numeric.parse_id, {"12": 12, "0": 0, "-5": -5, **invalid})


def test_parse_timestamp():
    invalid = [
        "2022-02-30",
        "2022-1-5",
        "2022-01-05 24:00:00",
        "2022-01-05T01:02:03",
        " 2022-01-05",
        "0000-01-01",
        "",
    ]
    # The second timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    valid = {
        "2022-01-05": datetime(2022, 1, 5),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    assert_maps(dates.parse_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_quarter_label_and_number():
    days = [("2021-12-31",), ("2022-01-01",), (None,)]
    assert evaluate(dates.quarter_label, "day date", days) == ["2021-4", "2022-1", None]
    q4_2021, q1_2022, _ = evaluate(dates.quarter_number, "day date", days)
    assert q1_2022 == q4_2021 + 1


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        dates.DateRange(date(2022, 1, 2), date(2022, 1, 1))


def test_underscore_is_the_only_keyword_wildcard():
    cases = {
        "xA_By": True,
        "A–B": True,
        "A\nB": True,
        "A🎁B": True,
        "AB": False,
        "a_b": False,
        None: None,
    }
    assert_maps(
        lambda column: text.contains_any_keyword(column, "A_B", "5%_x"),
        {**cases, "5% x": True, "55 x": False},
    )


def test_constant_column_statistics_are_null_across_partitions():
    df = make_df(
        "x double, y double", [(0.1, float(n)) for n in range(50)]
    ).repartition(7)
    assert values(
        df.agg(statistics.correlation("x", "y"), statistics.nonzero_variance("x"))
    ) == [(None, None)]

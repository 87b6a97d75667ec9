"""Tests for running and trailing aggregates against a pure Python reference, with and without group slicing."""

import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from moundline.operators.medians import weighted_medians
from moundline.operators.ordered import OrderedGroups
from moundline.operators.slicing import HOT_GROUP_SETTING, SLICE, Slicing
from tests.builders import values


def _generate_skewed_rows(n: int) -> list[tuple]:
    rng = random.Random(n)
    keys = ["hot"] * 6 + [None] * 4 + list("abcde")
    return [
        (
            rng.choice(keys),
            rng.choice([None, 1, 2, 3]),
            row_id,
            rng.randint(0, 3),
            rng.choice([None, None, -2.5, 4.0]),
        )
        for row_id in rng.sample(range(n), n)
    ]


def _brute_force_window(
    rows: list[tuple], span: int, include_current: bool
) -> list[tuple]:
    groups, results = defaultdict(list), {}
    for key, _, row_id, int_value, nullable_value in sorted(
        rows, key=lambda row: (row[1] or 0, row[2])
    ):
        groups[key].append((int_value, nullable_value))
        frame = groups[key] if include_current else groups[key][:-1]
        non_null = [value for _, value in frame if value is not None]
        trailing_sum = sum(value for value, _ in frame[-span:])
        results[row_id] = (
            len(groups[key]),
            sum(non_null) if non_null else None,
            max(non_null, default=None),
            trailing_sum,
        )
    return [results[row_id] for row_id in sorted(results)]


@pytest.mark.parametrize("least_hot", [1, 10**6], ids=["sliced", "whole"])
@pytest.mark.parametrize(
    "span, include_current", [(1, True), (3, False), (100, True), (100, False)]
)
def test_window_aggregates_match_brute_force(
    spark, configure, least_hot, span, include_current
):
    configure(HOT_GROUP_SETTING, least_hot)
    rows = _generate_skewed_rows(500)
    df = spark.createDataFrame(
        rows, "key string, day int, id int, whole int, sparse double"
    )
    result = (
        OrderedGroups.of(df, ["key"], ["day", "id"])
        .numbered("place")
        .running_sums({"total": col("sparse")}, include_current)
        .running_maxima({"highest": col("sparse")}, include_current)
        .trailing_sums({"recent": col("whole")}, span, include_current)
        .rows
    )
    assert set(result.columns) == {*df.columns, "place", "total", "highest", "recent"}
    assert values(
        result, "place", "total", "highest", "recent", by="id"
    ) == _brute_force_window(rows, span, include_current)


def test_hot_key_is_sliced_evenly_within_single_day(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "DATE '2024-05-01' AS day", "id"
    )
    slicing = Slicing.find(df, ["key"], [col("day"), col("id")])
    slice_sizes = (
        slicing.add_slice(df)
        .dropna(subset=[SLICE])
        .groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert {row.key for row in slice_sizes} == {-1}
    assert sum(row["count"] for row in slice_sizes) == 200_000
    assert max(row["count"] for row in slice_sizes) < 600_000 / 8 / 2


def test_balanced_groups_and_empty_tables_are_not_sliced(spark):
    df = spark.range(600_000).selectExpr("id % 1000 AS key", "id")
    assert Slicing.find(df, ["key"], [col("id")]) is None
    assert Slicing.find(df.limit(0), ["key"], [col("id")]) is None


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.none() | st.integers(-9, 9).map(float),
            st.integers(1, 4),
        ),
        min_size=9,
    )
)
@example([(0, 1.0, 2), (0, 2.0, 2), (1, None, 5)])
def test_weighted_median_matches_median_of_repeated_values(spark, sliced, rows):
    repeated = defaultdict(list)
    for key, value, weight in rows:
        if value is not None:
            repeated[key] += [value] * weight
    df = spark.createDataFrame(rows, "key int, value double, weight int")
    medians = dict(weighted_medians(df, ["key"], "value", "weight").collect())
    assert medians == {
        key: statistics.median(group_values) for key, group_values in repeated.items()
    }

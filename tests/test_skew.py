"""Test that hot keys are split across tasks and results match plain Spark joins and windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from factorloom.operators import joins, skew
from factorloom.operators.components import group_by_shared_keys
from factorloom.operators.ranking import top_per_group
from factorloom.operators.skew import (
    SkewAwareGrouping,
    colocate,
    find_hot_keys,
    salted_join,
)
from factorloom.session import GROUP_ROW_LIMIT
from tests.support import assert_same_rows, make_df, physical_plan, setting


@pytest.fixture
def small_limit(spark):
    with (
        setting(spark, GROUP_ROW_LIMIT, 10),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture
def skewed(spark, small_limit):
    """A DataFrame with key 0 in half of the rows, a null key in a sixth, and many duplicates."""
    return spark.range(0, 600, 1, 16).selectExpr(
        "case when id % 2 = 0 then 0 when id % 3 > 0 then id % 61 end as k",
        "if(id % 7 > 0, id % 5, null) as v",
    )


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_keys_over_row_limit_are_hot(skewed):
    slices_by_key = {
        row["_key"]["k"]: row["_slices"]
        for row in find_hot_keys(skewed, ["k"]).collect()
    }
    assert slices_by_key == {0: 31, None: 10}
    assert find_hot_keys(skewed.filter("k > 0"), ["k"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    right = make_df(
        spark,
        "k long, r string",
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
    )
    assert_same_rows(
        salted_join(skewed, right, ["k"], how), skewed.join(right, "k", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_with_hot_keys_on_both_sides(spark, skewed, how):
    right = spark.range(0, 130, 1, 2).selectExpr(
        "array(0, 3, 99, null, id)[id % 5] as k", "id"
    )
    joined = salted_join(skewed, right, ["k"], how, many_to_many=True)
    assert_same_rows(joined, skewed.join(right, "k", how))


@pytest.mark.parametrize("max_keys", [1, 100])
@pytest.mark.parametrize("exclude", [False, True])
def test_universe_is_broadcast_only_within_key_limit(
    spark, skewed, monkeypatch, max_keys, exclude
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    universe = make_df(spark, "k long", [(0,), (0,), (3,), (None,)])
    filtered = joins.restrict_to_universe(skewed, universe, exclude)
    assert ("SortMergeJoin" in physical_plan(filtered)) == (max_keys == 1)
    assert_same_rows(
        filtered, skewed.join(universe, "k", "left_anti" if exclude else "left_semi")
    )


def test_hot_key_is_split_across_partitions(spark, skewed):
    hot_key_df = skewed.filter("k = 0")
    right = make_df(spark, "k long, r string", [(0, "a")])
    numbered = (
        SkewAwareGrouping.measure(hot_key_df, ["k"])
        .with_row_number(hot_key_df, ["v"], "n")
        .filter("n > 0")
    )
    assert largest_partition_share(hot_key_df.join(right, "k")) == 1
    assert largest_partition_share(salted_join(hot_key_df, right, ["k"])) < 0.5
    assert largest_partition_share(numbered) < 0.5
    assert largest_partition_share(colocate(hot_key_df, ["k"])) < 0.5


@pytest.mark.parametrize(("n_left", "n_right"), [(9, 9), (300, 1), (1, 300), (40, 40)])
def test_join_fanout_from_single_partition_is_distributed(
    spark, small_limit, n_left, n_right
):
    left, right = (
        spark.range(0, n, 1, 1).selectExpr("id div 999 as k") for n in (n_left, n_right)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "true"):
        joined = joins.join_panels(left, right, ["k"])
        assert largest_partition_share(joined) < 0.5
    row_count = joins.joined_row_count(left, right, ["k"]).first()[0]
    assert joined.count() == row_count == n_left * n_right


def test_hot_keys_beyond_broadcast_limit_are_split(spark, small_limit, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 100)
    df = spark.range(11 * 12_000).selectExpr("id % 12000 as k")
    grouping = SkewAwareGrouping.measure(df, ["k"])
    with_counts = grouping.with_totals(df, {"n": count("*")})
    assert grouping.hot.count() == 12_000 and "Broadcast" not in physical_plan(
        with_counts
    )
    assert (
        with_counts.filter("n = 11").count()
        == salted_join(df, df.distinct(), ["k"]).count()
    )


@pytest.mark.parametrize("keys", [("k",), ()])
def test_skew_aware_windows_match_plain_windows(skewed, keys):
    skew_aware = SkewAwareGrouping.measure(skewed, keys)
    plain = SkewAwareGrouping(keys)
    order = [desc_nulls_last("v"), "k"]
    assert skew_aware.hot is not None
    for operator in (
        lambda g: g.with_totals(skewed, {"n": count("v"), "top": F.max("v")}),
        lambda g: g.with_row_number(skewed, order, "n"),
        lambda g: g.with_previous(skewed, order, {"before": "v"}),
    ):
        assert_same_rows(operator(skew_aware), operator(plain))


def test_top_per_group_matches_full_ranking(spark):
    df = spark.range(0, 2000, 1, 80).selectExpr(
        "id % 3 as g", "hash(id) % 50 as v", "id"
    )
    order = [desc("v"), "id"]
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("g").orderBy(*order))
    )
    assert_same_rows(
        top_per_group(df, ["g"], order, 4, "rank"), ranked.filter("rank <= 4")
    )


def test_connected_components_handle_long_chains_and_hot_keys(spark, either_route):
    chain = random.Random(2).sample(range(100, 140), 40)
    edges = [(member, i + step) for i, member in enumerate(chain) for step in (0, 1)]
    edges += [(member, 100) for member in range(200, 230)] * 2
    edges += [(7, 200), (7, 201), (None, 0), (None, 100)]
    components = group_by_shared_keys(make_df(spark, "m long, k long", edges), "m", "k")
    assert {row["m"]: row[1:] for row in components.collect()} == {
        **dict.fromkeys(chain, (100, 40, 41)),
        **dict.fromkeys(range(200, 230), (200, 30, 1)),
        7: (7, 1, 2),
    }

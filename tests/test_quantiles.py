"""Test sort-based and compression-based quantiles against hand-computed and exact values."""

import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pytest import approx

from factorloom.operators.quantiles import (
    Quantile,
    approx_quantiles,
    group_quantiles,
    percentile_levels,
    step_quantiles,
    weighted_quantiles,
)
from factorloom.session import GROUP_ROW_LIMIT
from tests.support import make_df, setting

SCHEMA = "g int, x double, w double"
QUARTILES = percentile_levels([0, 25, 50, 75, 100])
LEVELS = percentile_levels([0, 5, 33, 50, 67, 99, 100])


def step_quantile(pairs, level):
    pairs = sorted(
        (x, Fraction(str(w))) for x, w in pairs if x is not None and w and w > 0
    )
    cum_weights = list(accumulate(w for _, w in pairs))
    candidates = (
        x
        for (x, _), cw in zip(pairs, cum_weights)
        if cw >= Fraction(str(level)) * cum_weights[-1]
    )
    return next(candidates, None)


@pytest.fixture(scope="module")
def awkward_groups():
    """Edge-case groups: dispersed, clustered, tied, extreme, no positive weight and single-row."""
    rng = random.Random(5)
    samplers = {
        None: lambda: rng.gauss(0, 1),
        1: lambda: 1000 + rng.randrange(50) * 1e-12,
        2: lambda: rng.choice([0.0, -0.0, 0.0, 1.0, -1.0, None]),
        3: lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
    }
    weights = [None, -1.0, 0.0, 0.1, 0.1, 0.3, 2.5, 70.0]
    groups = {
        g: [(sample(), rng.choice(weights)) for _ in range(300)]
        for g, sample in samplers.items()
    }
    return groups | {4: [(1.0, 0.0), (2.0, None), (3.0, -1.0)], 5: [(7.0, 1.0)]}


def make_grouped_df(spark, groups):
    return make_df(
        spark, SCHEMA, [(g, x, w) for g, pairs in groups.items() for x, w in pairs]
    )


def test_integer_weight_is_equivalent_to_repeated_rows(spark, either_route):
    groups = {
        1: [(x, 1) for x in (-5, 1, 2, 2, 10)],
        2: [(-5, 1), (1, 1), (2, 2), (10, 1)],
    }
    result = weighted_quantiles(
        make_grouped_df(spark, groups), ["g"], "x", QUARTILES, "w"
    )
    assert [row[2:] for row in result.collect()] == [(-5, 1, 2, 2, 10)] * 2


def test_interpolated_and_self_weighted_quantiles_differ(spark):
    df = make_grouped_df(spark, {1: [(x, x) for x in (1, 2, 3, 10)]})
    assert group_quantiles(df, ["g"], "x", QUARTILES).first()[2:] == (
        1,
        1.75,
        2.5,
        4.75,
        10,
    )
    assert weighted_quantiles(df, ["g"], "x", QUARTILES, "x").first()[2:] == (
        1,
        3,
        10,
        10,
        10,
    )


def test_cumulative_weight_threshold_is_inclusive(spark, either_route):
    df = make_grouped_df(spark, {1: [(x, 0.1) for x in range(1, 101)]})
    quantiles = {"count": Quantile(0.07), "weight": Quantile(0.33, "w")}
    assert step_quantiles(df, ["g"], "x", quantiles).first()[1:] == (100, 7, 33)


def test_min_and_max_include_values_with_negligible_weight(spark, either_route):
    df = make_grouped_df(spark, {1: [(1, 1e-30), (2, 1e30), (3, 1e-30)]})
    assert weighted_quantiles(df, ["g"], "x", QUARTILES, "w").first()[2:] == (
        1,
        2,
        2,
        2,
        3,
    )


def test_nan_and_infinities_are_treated_as_null(spark, either_route):
    pairs = [
        (1, 1),
        (2, 1),
        (3, np.nan),
        (4, np.inf),
        (np.nan, 1),
        (np.inf, 1),
        (-np.inf, 1),
    ]
    result = weighted_quantiles(
        make_grouped_df(spark, {1: pairs}), ["g"], "x", QUARTILES, "w"
    )
    assert result.first()[1:] == (4, 1, 1, 1, 2, 2)


def test_step_quantiles_match_exact_arithmetic(spark, awkward_groups, either_route):
    result = weighted_quantiles(
        make_grouped_df(spark, awkward_groups), ["g"], "x", LEVELS, "w"
    )
    by_group = {row["g"]: row[1:] for row in result.collect()}
    assert by_group.keys() == awkward_groups.keys()
    for g, pairs in awkward_groups.items():
        count = sum(x is not None for x, _ in pairs)
        assert by_group[g] == (
            count,
            *(step_quantile(pairs, p) for p in LEVELS.values()),
        )


def test_interpolated_quantiles_match_numpy(spark, awkward_groups, either_route):
    rows = group_quantiles(
        make_grouped_df(spark, awkward_groups), ["g"], "x", LEVELS
    ).collect()
    assert len(rows) == len(awkward_groups)
    for row in rows:
        values = [x for x, _ in awkward_groups[row["g"]] if x is not None]
        assert row[2:] == approx(
            np.quantile(values, list(LEVELS.values())), rel=1e-12, abs=0
        )


def test_estimates_are_within_tolerance(spark, awkward_groups, either_route):
    groups = {
        g: [p for p in awkward_groups[g] if p[1] and p[1] > 0] for g in (None, 1, 3)
    }
    result = weighted_quantiles(
        make_grouped_df(spark, groups), ["g"], "x", LEVELS, "w", tolerance=0.05
    )
    for row in result.collect():
        for name, level in LEVELS.items():
            low, high = (
                step_quantile(groups[row["g"]], min(p, 1))
                for p in (level, level + 0.05)
            )
            assert low <= row[name] <= high


def test_estimates_are_independent_of_row_limit_and_other_groups(spark):
    def estimate_quantiles(sizes, row_limit):
        groups = {
            g: [(1 + i / 1000, 1) for i in range(size)] for g, size in enumerate(sizes)
        }
        with setting(spark, GROUP_ROW_LIMIT, row_limit):
            result = weighted_quantiles(
                make_grouped_df(spark, groups), ["g"], "x", LEVELS, "w", 0.1
            )
            return sorted(result.collect())

    expected = estimate_quantiles([50, 400, 900], 100_000)
    assert (
        expected
        == estimate_quantiles([50, 400, 900], 500)
        == estimate_quantiles([50, 400, 900], 2)
    )
    assert expected[:2] == estimate_quantiles([50, 400], 500)


def test_empty_input_returns_null_quantiles_and_no_groups(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert tuple(weighted_quantiles(empty_df, [], "x", {"m": 0.5}, "w").first()) == (
        0,
        None,
    )
    assert weighted_quantiles(empty_df, ["g"], "x", {"m": 0.5}).count() == 0


@pytest.mark.parametrize(
    "operator", [weighted_quantiles, group_quantiles, approx_quantiles]
)
@pytest.mark.parametrize("level", [-0.01, 1.01, float("nan")])
def test_rejects_levels_outside_unit_interval(spark, operator, level):
    with pytest.raises(ValueError, match="between 0 and 1"):
        operator(make_df(spark, SCHEMA, []), ["g"], "x", {"q": level})

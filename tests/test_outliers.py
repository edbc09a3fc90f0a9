import random
import statistics
from dataclasses import astuple
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.comparing import collect_sorted
from winnowry.functions.amounts import AMOUNT_TYPE, from_unscaled
from winnowry.operators.outliers import (
    OutlierLimit,
    repeat_capping,
    sigma_limits,
    winsorize_by_group,
    winsorize_upper,
)

CENT = Decimal("0.01")


def exact_outlier_threshold(values: list[Decimal]) -> Decimal:
    with localcontext() as context:
        context.prec = 60
        return statistics.mean(values) + 2 * statistics.stdev(values)


@pytest.fixture
def amounts(table):
    return lambda values: table(
        [(value and Decimal(value),) for value in values], f"v {AMOUNT_TYPE}"
    )


@pytest.mark.parametrize(
    "values",
    [
        ["1", "2", "3", "400.1234"],
        ["-5", "-7.5", "-6", "-6.01"],
        ["99999999999999.9999", "-99999999999999.9999", "0.0001"] * 200,
        ["1000000000000.0001", "1000000000000.0002", "1000000000000.0003"],
    ],
)
def test_outlier_threshold_is_exact_at_any_magnitude(amounts, values):
    threshold = sigma_limits(amounts([*values, None]).repartition(3), ["v"])["v"]
    expected = exact_outlier_threshold([Decimal(value) for value in values])
    assert from_unscaled(threshold.units) == expected.quantize(
        Decimal("0.0001"), ROUND_FLOOR
    )
    assert from_unscaled(threshold.cap_units) == expected.quantize(CENT, ROUND_HALF_UP)


@pytest.mark.parametrize("values", [[], ["7"], ["0.1001"] * 30, [None, None]])
def test_columns_without_variance_are_unchanged(amounts, values):
    assert collect_sorted(winsorize_upper(amounts(values), "v")) == collect_sorted(
        amounts(values)
    )


def test_only_values_strictly_above_unrounded_threshold_are_capped(amounts):
    capped_df = winsorize_upper(
        amounts(["10.0050", "10.0051", None]), "v", OutlierLimit(100_050)
    )
    assert collect_sorted(capped_df) == [
        (Decimal("10.005"),),
        (Decimal("10.01"),),
        (None,),
    ]


def test_threshold_is_computed_per_group(table):
    rows = [*[(None, Decimal(10))] * 8, (None, Decimal(100)), ("dear", Decimal(900))]
    capped_df = winsorize_by_group(
        table(rows, f"kind string, v {AMOUNT_TYPE}"), "v", "kind"
    )
    assert set(collect_sorted(capped_df)) == {
        (None, 10, 80, 10),
        (None, 100, 80, 80),
        ("dear", 900, None, 900),
    }


@pytest.mark.parametrize("page_size", [7, 10_000])
def test_iterative_capping_matches_brute_force(amounts, page_size):
    rng = random.Random(5)
    initial_values = [f"{rng.lognormvariate(3, 1):.4f}" for _ in range(300)] * 2
    values, expected = [Decimal(value) for value in initial_values], []
    while not expected or expected[-1][1]:
        threshold = exact_outlier_threshold(values).quantize(CENT, ROUND_HALF_UP)
        capped_count = sum(value > threshold for value in values)
        values = [min(value, threshold) for value in values]
        expected.append((threshold, capped_count, sum(values)))

    passes = repeat_capping(amounts([*initial_values, None]), "v", page_size=page_size)
    assert [astuple(capping_pass) for capping_pass in passes] == expected


def test_iterative_capping_requires_two_values_and_respects_max_passes(amounts):
    assert repeat_capping(amounts(["5"]), "v") == []
    assert len(repeat_capping(amounts(["1"] * 20 + ["1000"]), "v", max_passes=3)) == 3

import math
import random
import statistics

import pytest

from tests import datasets
from tests.comparing import collect_sorted
from winnowry.operators import models
from winnowry.plans import learning


def test_categories_are_predicted_from_names(run):
    result, store = run(learning.predict_category, "sf0.01")
    pairs = collect_sorted(result, "label", "predicted")
    accuracy = statistics.mean(
        label == predicted for label, predicted in pairs if label
    )
    assert accuracy > 0.7
    assert {predicted for _, predicted in pairs} <= {
        label for label, _ in pairs if label
    }
    assert store.read("predicted_categories_report").first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (learning.predict_delivery_days, "predicted_delivery_days"),
        (learning.predict_freight, "predicted_freight"),
    ],
)
def test_held_out_mae_is_well_below_median_baseline(run, job, name):
    result, store = run(job, "sf0.01")
    labeled_pairs = [
        (float(row[-2]), row[-1]) for row in result.collect() if row[-2] is not None
    ]
    median = statistics.median(actual for actual, _ in labeled_pairs)
    mae = statistics.mean(
        abs(actual - predicted) for actual, predicted in labeled_pairs
    )
    baseline_mae = statistics.mean(abs(actual - median) for actual, _ in labeled_pairs)
    assert mae <= 0.8 * baseline_mae
    assert tuple(store.read(f"{name}_report").first()) == pytest.approx(
        (len(labeled_pairs), mae, baseline_mae), rel=1e-3
    )


@pytest.mark.parametrize(
    "job", [learning.predict_delivery_days, learning.predict_freight]
)
def test_edge_case_rows_all_get_a_finite_prediction(run, job):
    rows = run(job, "odd_rows").result.collect()
    assert len({row.row_pos for row in rows}) == len(rows) > 100
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_edge_case_products_all_get_a_category(run):
    assert collect_sorted(
        run(learning.predict_category, "odd_rows").result,
        "count(*)",
        "count(predicted)",
    ) == [(200, 200)]


def test_group_targets_do_not_leak_into_own_predictions(table, any_scale):
    def collect_predictions(target: float, label: str) -> list[tuple]:
        rows = [
            (n, f"g{n % 40}", ("hot", None)[n % 2], ["word"], n % 7.0, "aba"[n % 3])
            for n in range(120)
        ]
        rows += [
            (pos, "own", "hot", ["word", "rare"], target, label)
            for pos in range(120, 300)
        ]
        df = table(
            rows,
            "pos bigint, grp string, level string, words array<string>, y double, label string",
        )
        regression_df = models.predict_by_factors(
            df, "y", "grp", [["level"]]
        ).withColumnRenamed("prediction", "number")
        predictions_df = models.classify_by_words(
            regression_df, "pos", "words", "label", "grp"
        )
        return collect_sorted(
            predictions_df.filter("grp = 'own'"), "pos", "number", "prediction"
        )

    assert collect_predictions(1.0, "a") == collect_predictions(1000.0, "z")


def test_multivariate_anomaly_ranks_first(spark, tmp_path):
    rng = random.Random(10)
    prices = {f"O{i}": rng.randint(20, 200) for i in range(300)}
    payments = {order: price + 10 for order, price in prices.items()}
    prices["mismatch"], payments["mismatch"] = 190, 35
    prices["unreadable"], payments["unreadable"] = 100, "n/a"
    tables = datasets.raw_tables(
        orders=[
            (order, "C1", "2023-01-01", f"2023-01-{rng.randint(10, 20)}")
            for order in prices
        ],
        order_items=[
            (order, "P1", str(price), "10") for order, price in prices.items()
        ],
        payments=[(order, "pix", str(value)) for order, value in payments.items()],
    )
    ranking = sorted(
        learning.score_order_anomalies(
            spark, datasets.write(tmp_path, tables)
        ).collect()
    )
    assert [row.anomaly_rank for row in ranking] == list(range(1, 303))
    assert (ranking[0].order_id, ranking[0].main_feature) == ("mismatch", "paid_share")
    assert ranking[0].anomaly_score > 5 * ranking[1].anomaly_score
    assert (
        [row.order_id for row in ranking if row.caught_by_rule]
        == [ranking[-1].order_id]
        == ["unreadable"]
    )


def test_edge_case_orders_all_get_a_finite_score(run):
    ranking = run(learning.score_order_anomalies, "odd_rows").result.collect()
    assert len({row.order_id for row in ranking}) == len(ranking) > 50
    assert all(0 <= row.anomaly_score < math.inf for row in ranking)

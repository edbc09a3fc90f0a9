"""The malformed IDs, dates and amounts in these tests are synthetic."""

from decimal import Decimal

from tests import datasets
from tests.comparing import collect_sorted
from winnowry.functions.amounts import normalize_amount_text
from winnowry.plans import cleaning, rescue, settlement


def test_normalizes_only_unambiguous_amounts(table):
    expected = {
        "34,90": "34.90",
        " R$ 1.234,5 ": "1234.5",
        "$ -7": "-7",
        "$ 1,234.56": "1234.56",
        **dict.fromkeys(["1,234", "$ 1.234", "12.34,56", "1,2,3", "$", "free", None]),
    }
    amounts_df = table([(text,) for text in expected], "v string")
    assert (
        dict(amounts_df.select("v", normalize_amount_text("v")).collect()) == expected
    )


def test_rescue_repairs_values_so_cleaning_retains_them(spark, tmp_path):
    tables = datasets.raw_tables(
        products=[("P1", None, None), ("P2", None, None), ("p2", None, None)],
        orders=[("O1", None, "05/01/2023", "31/02/2023")],
        order_items=[
            (" o1", "p1", "34,90", "n/a"),
            ("O1", " P2", "5", "1"),
            ("O1", "P1", None, "$ 2"),
        ],
    )
    rescued_dir = f"{tmp_path}/rescued"
    repairs_df = rescue.rescue_raw(spark, datasets.write(tmp_path, tables), rescued_dir)
    assert dict(collect_sorted(repairs_df, "old_value", "new_value")) == {
        " o1": "O1",
        "p1": "P1",
        "34,90": "34.9000",
        "$ 2": "2.0000",
        "05/01/2023": "2023-01-05",
    }
    assert collect_sorted(cleaning.clean_order_items(spark, rescued_dir)) == [
        (1, "O1", "P1", Decimal("34.9"), None),
        (3, "O1", "P1", None, 2),
    ]


def test_classifies_duplicate_payments_by_order_balance(spark, tmp_path):
    prices = {"doubled": "45", "instalments": "95", "unclear": "70"}
    tables = datasets.raw_tables(
        orders=[(order_id, "C1", None, None) for order_id in prices],
        order_items=[
            (order_id, "P1", price, "5") for order_id, price in prices.items()
        ],
        payments=[
            (order_id, "card", value)
            for order_id in prices
            for value in ("50", "50.00")
        ],
    )
    verdicts_df = settlement.find_doubled_payments(
        spark, datasets.write(tmp_path, tables)
    )
    assert collect_sorted(verdicts_df, "order_id", "verdict") == [
        (order_id, order_id) for order_id in prices
    ]

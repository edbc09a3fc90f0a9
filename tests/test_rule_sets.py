import json

import pytest

from tests.comparing import collect_sorted
from winnowry.operators import expectations
from winnowry.plans import rule_sets, suggestions


def test_suggestions_infer_keys_relations_and_formats(run):
    result_df = run(suggestions.suggest_quality_rules, "sf0.01").result
    rules = {
        name: json.loads(config)
        for name, config in collect_sorted(result_df, "rule_name", "config")
    }

    def get_rule_fields(kind: str, *fields: str) -> set[tuple]:
        return {
            tuple(str(rule[field]) for field in fields)
            for rule in rules.values()
            if rule["kind"] == kind
        }

    assert get_rule_fields("relation", "table", "parent") == {
        ("orders_raw", "customers_raw"),
        ("order_items_raw", "orders_raw"),
        ("order_items_raw", "products_raw"),
        ("payments_raw", "orders_raw"),
    }
    assert get_rule_fields("key", "table", "column", "together_with") == {
        ("customers_raw", "customer_id", "[]"),
        ("products_raw", "product_id", "[]"),
        ("orders_raw", "order_id", "[]"),
        ("order_items_raw", "order_id", "['product_id']"),
    }
    assert len(rules["payments_raw.payment_type:allowed_values"]["values"]) == 5
    assert rules["orders_raw.order_id:format"]["pattern"] == "O[0-9A-F]{10}"
    assert rules["orders_raw.purchased_at:date_range"]["earliest"] == "2022-01-01"
    assert rules["order_items_raw.price:number_range"]["above"] == 0


def test_suggested_rules_run_without_modification(spark, run, data):
    suggested_df = run(suggestions.suggest_quality_rules, "odd_rows").result
    rules = [json.loads(config) for (config,) in collect_sorted(suggested_df, "config")]
    result_df = rule_sets.run_rule_set(spark, data("odd_rows"), rules=rules)
    assert rules and collect_sorted(result_df) == collect_sorted(
        suggested_df, "rule_name", "checked_rows", "failed_rows"
    )


def test_rules_parse_string_columns_as_amounts_and_dates(spark, data, tmp_path):
    def make_rule(kind: str, table: str, column: str, **fields) -> dict:
        return {
            "name": kind,
            "kind": kind,
            "table": table,
            "column": column,
            "issue_id": "X1",
            **fields,
        }

    rules = [
        make_rule("not_null", "orders_raw", "delivered_at"),
        make_rule("format", "orders_raw", "customer_id", pattern="C[1-3]"),
        make_rule(
            "date_range",
            "orders_raw",
            "purchased_at",
            earliest="2023-02-10",
            latest="2023-04-01",
        ),
        make_rule(
            "allowed_values", "payments_raw", "payment_type", values=["pix", "boleto"]
        ),
        make_rule("number_range", "order_items_raw", "price", at_least=20, at_most=100),
        make_rule("no_outlier", "payments_raw", "payment_value"),
    ]
    result_df = rule_sets.run_rule_set(spark, data("worked_example"), rules=rules)
    assert dict(collect_sorted(result_df, "rule_name", "failed_rows")) == {
        "not_null": 1,
        "format": 1,
        "date_range": 3,
        "allowed_values": 2,
        "number_range": 2,
        "no_outlier": 1,
    }


def test_every_failure_is_stored_as_a_finding(run):
    result_df, store = run(rule_sets.run_rule_set, "odd_rows")
    finding_counts_df = (
        store.read("rule_findings")
        .filter("status = 'OPEN'")
        .groupBy("rule_name")
        .count()
    )
    assert collect_sorted(finding_counts_df) == collect_sorted(
        result_df, "rule_name", "failed_rows"
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="unknown kinds"):
        expectations.from_config([{"kind": "wishful"}])
    with pytest.raises(ValueError, match="name of its own"):
        expectations.from_config(rule_sets.load_trade_rules() * 2)

"""Validation of arbitrary tables against a configurable set of data quality rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import run_timestamp
from winnowry.operators import expectations
from winnowry.operators.audit import OPEN
from winnowry.plans.catalog import get_severity
from winnowry.shop import DEFAULT_RUN_DATE
from winnowry.sources.constants import create_literal_df
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs


def load_trade_rules() -> list[dict[str, Any]]:
    """Load the bundled rules for the typed customer, part, orders, lineitem and events tables."""
    return json.loads(
        resources.files(__package__).joinpath("trade_rules.json").read_text()
    )


def run_rule_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Sequence[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Validate tables of any schema against a list of rules and count the failing rows per rule.

    See :mod:`winnowry.operators.expectations` for the format of ``rules``, which defaults to the bundled rules.
    Every failure is stored as an open finding in ``rule_findings``.
    """
    inputs = Inputs(spark, data_dir)
    parsed_rules = expectations.from_config(
        load_trade_rules() if rules is None else rules
    )
    tables = {
        name: inputs.read(name)
        for name in sorted(set().union(*(rule.tables() for rule in parsed_rules)))
    }
    rule_metadata_df = create_literal_df(
        spark,
        [
            (
                rule.name,
                rule.issue_id,
                rule.table,
                rule.column,
                get_severity(rule.issue_id),
            )
            for rule in parsed_rules
        ],
        "rule_name string, issue_id string, table_name string, column_name string, severity string",
    )
    audit_columns = {
        "status": F.lit(OPEN),
        "detected_at": run_timestamp(run_date),
        "pipeline_stage": F.lit("RULE_SET"),
    }
    failures_df = expectations.find_failures(tables, parsed_rules)
    findings_df = failures_df.join(
        F.broadcast(rule_metadata_df), "rule_name"
    ).withColumns(audit_columns)
    return expectations.summarize_failures(
        tables,
        parsed_rules,
        TableStore(spark, output_dir).save("rule_findings", findings_df),
    )

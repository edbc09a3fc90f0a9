"""Catalog of audit trail issue types and the data quality rules that report them."""

from __future__ import annotations

from typing import NamedTuple

from winnowry.operators.audit import AuditRule
from winnowry.shop import (
    ITEM_ORDER,
    ITEM_PRODUCT,
    ITEMS,
    ORDER_CUSTOMER,
    ORDERS,
    PAYMENT_ORDER,
    PAYMENTS,
    Relation,
    Table,
)


class IssueType(NamedTuple):
    issue_type: str
    severity: str
    issue_description: str
    default_action: str


# Issue codes with their types and severities. Persisted logs reference them, so they must not change.
CATALOG = {
    "I001": IssueType(
        "NULL_ANALYTICAL_FIELD",
        "MEDIUM",
        "A field that reports use is null.",
        "Keep the row.",
    ),
    "I002": IssueType(
        "DUPLICATE_PRIMARY_KEY",
        "HIGH",
        "Several rows share a key.",
        "Keep the oldest row.",
    ),
    "I006": IssueType(
        "INVALID_PRICE_VALUE",
        "CRITICAL",
        "A price is no positive number.",
        "Set it to null.",
    ),
    "I007": IssueType(
        "OUTLIER_PRICE_VALUE", "MEDIUM", "An amount lies far above the rest.", "Cap it."
    ),
    "I009": IssueType(
        "INVALID_DATE_VALUE",
        "MEDIUM",
        "A date is missing or implausible.",
        "Set it to null.",
    ),
    "I010": IssueType(
        "INCONSISTENT_DATE_SEQUENCE",
        "HIGH",
        "Delivery precedes purchase.",
        "Drop the delivery date.",
    ),
    "I011": IssueType(
        "ORPHAN_FOREIGN_KEY",
        "HIGH",
        "A row has no parent.",
        "Register and remove the row.",
    ),
    "I014": IssueType(
        "INVALID_PAYMENT_VALUE",
        "CRITICAL",
        "A payment is no positive number.",
        "Set it to null.",
    ),
    "I016": IssueType(
        "NULL_MANDATORY_FIELD", "MEDIUM", "An id is null.", "Ask the source for the id."
    ),
    "I017": IssueType(
        "ORDER_WITHOUT_ITEMS",
        "MEDIUM",
        "An order has no usable item.",
        "Keep it out of reports.",
    ),
    "I018": IssueType(
        "OUTLIER_FREIGHT_VALUE",
        "MEDIUM",
        "Freight is out of proportion.",
        "Cap it by the price.",
    ),
    "I019": IssueType(
        "OUTLIER_PAYMENT_VALUE",
        "MEDIUM",
        "A payment lies far above the rest.",
        "Cap it.",
    ),
    "I020": IssueType(
        "PAYMENT_WITHOUT_ORDER_ITEMS",
        "MEDIUM",
        "An empty order was paid.",
        "Remove the payment.",
    ),
}

ORPHAN = "I011"

ORDER_DATES_LABEL = "purchased_at / delivered_at"

# These issues are logged at most once per order, regardless of which column a previous run logged them under.
_ORDER_LEVEL_ISSUE_CODES = ("I009", "I010", ORPHAN, "I017")


def get_severity(code: str) -> str:
    """Return the severity of an issue code, defaulting to ``LOW`` for unknown codes."""
    return CATALOG[code].severity if code in CATALOG else "LOW"


def _build_rule(
    code: str,
    table: Table,
    column: str,
    flag: str,
    description: str,
    remediation: str,
    value_sql: str | None = None,
    parent: Table | None = None,
) -> AuditRule:
    return AuditRule(
        issue_id=code,
        severity=CATALOG[code].severity,
        table=table.staging,
        column=column,
        flag=flag,
        record_id=table.record_id,
        value=value_sql or column,
        description=description,
        remedy=remediation,
        parent_table=parent and parent.staging,
        settles_any_column=table is ORDERS and code in _ORDER_LEVEL_ISSUE_CODES,
    )


def build_duplicate_key_rule(table: Table) -> AuditRule:
    value_sql = (
        table.key[0]
        if len(table.key) == 1
        else f"concat_ws(' / ', {', '.join(table.key)})"
    )
    return _build_rule(
        "I002",
        table,
        " / ".join(table.key),
        "repeated_key",
        "key is repeated",
        "Oldest row kept.",
        value_sql,
    )


def build_null_field_rule(table: Table, column: str, mandatory: bool) -> AuditRule:
    return _build_rule(
        "I016" if mandatory else "I001",
        table,
        column,
        f"null_{column}",
        "value is null",
        "",
    )


def _build_invalid_amount_rule(
    code: str, table: Table, column: str, remediation: str
) -> AuditRule:
    return _build_rule(
        code,
        table,
        column,
        f"invalid_{column}",
        "amount is no positive number",
        remediation,
        f"{column}_text",
    )


def _build_outlier_rule(table: Table, column: str, remediation: str) -> AuditRule:
    description = "amount is above the mean plus two standard deviations"
    return _build_rule(
        "I007",
        table,
        column,
        f"outlying_{column}",
        description,
        remediation,
        f"{column}_text",
    )


def _build_date_rule(
    code: str, flag: str, description: str, remediation: str
) -> AuditRule:
    value_sql = "concat_ws('', 'purchased_at: ', purchased_at_text, ', delivered_at: ', delivered_at_text)"
    return _build_rule(
        code, ORDERS, ORDER_DATES_LABEL, flag, description, remediation, value_sql
    )


def _build_orphan_rule(relation: Relation, flag: str, description: str) -> AuditRule:
    return _build_rule(
        ORPHAN,
        relation.child,
        relation.column,
        flag,
        description,
        "Orphan removed.",
        parent=relation.parent,
    )


INVALID_PRICE = _build_invalid_amount_rule("I006", ITEMS, "price", "Price set to null.")
INVALID_PAYMENT = _build_invalid_amount_rule(
    "I014", PAYMENTS, "payment_value", "Payment set to null."
)

PRICE_OUTLIER = _build_outlier_rule(ITEMS, "price", "Price capped at the limit.")
FREIGHT_OUTLIER = _build_outlier_rule(
    ITEMS, "freight_value", "Freight held to twice the price."
)
PAYMENT_OUTLIER = _build_outlier_rule(
    PAYMENTS, "payment_value", "Payment capped at the limit."
)

INVALID_DATES = _build_date_rule(
    "I009",
    "invalid_dates",
    "date is missing, misshapen or implausible",
    "Dates set to null.",
)
REVERSED_DATES = _build_date_rule(
    "I010", "reversed_dates", "delivery precedes purchase", "Delivery date set to null."
)

# Technical orphans: the parent never existed.
UNKNOWN_PARENT = {
    ORDER_CUSTOMER: _build_orphan_rule(
        ORDER_CUSTOMER, "unknown_customer", "customer does not exist"
    ),
    ITEM_PRODUCT: _build_orphan_rule(
        ITEM_PRODUCT, "unknown_product", "product does not exist"
    ),
    ITEM_ORDER: _build_orphan_rule(ITEM_ORDER, "unknown_order", "order does not exist"),
    PAYMENT_ORDER: _build_orphan_rule(
        PAYMENT_ORDER, "unknown_order", "order does not exist"
    ),
}

# Induced orphans: the parent order was removed during cleaning.
ORDER_REMOVED = {
    relation: _build_orphan_rule(
        relation, "order_removed", "order was removed by cleaning"
    )
    for relation in (ITEM_ORDER, PAYMENT_ORDER)
}

EMPTY_ORDER = _build_rule(
    "I017",
    ORDERS,
    "order_id",
    "no_items",
    "order has no usable item",
    "Empty order removed.",
)
EMPTY_ORDER_PAYMENT = _build_rule(
    "I020",
    PAYMENTS,
    "order_id",
    "no_items",
    "order has no usable item",
    "Removed with its order.",
)

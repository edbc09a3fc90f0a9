"""The web shop's data model: five tables, their keys and their relationships."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The date that jobs treat as today by default. It is fixed so that reruns are reproducible.
DEFAULT_RUN_DATE = date(2025, 1, 1)

# Known misspellings of normalized categories, and their corrections.
CATEGORY_CORRECTIONS = {"Eletranicos": "Eletronicos", "Eletronic": "Eletronicos"}

ID_COLUMNS = ("customer_id", "product_id", "order_id")

# Zero freight is free shipping. Every other amount must be positive.
ZERO_ALLOWED_COLUMNS = ("freight_value",)


@dataclass(frozen=True)
class Table:
    """The definition of a shop table. ``name`` is also the name of its source CSV feed."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()
    text_has_digits: bool = False

    @property
    def raw(self) -> str:
        return f"{self.name}_raw"

    @property
    def staging(self) -> str:
        return f"{self.name}_staging"

    @property
    def clean(self) -> str:
        return f"{self.name}_clean"

    @property
    def set_aside(self) -> str:
        return f"{self.name}_set_aside"

    @property
    def record_id(self) -> str:
        """The column that identifies a row in the audit trail."""
        return self.columns[0]


@dataclass(frozen=True)
class Relation:
    """A foreign key relationship in which the child column has the same name as the parent's key."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key[0]


CUSTOMERS = Table(
    "customers",
    ("customer_id", "customer_name", "customer_city"),
    key=("customer_id",),
    free_text=("customer_name", "customer_city"),
)
PRODUCTS = Table(
    "products",
    ("product_id", "product_name", "category"),
    key=("product_id",),
    free_text=("product_name", "category"),
    text_has_digits=True,
)
ORDERS = Table(
    "orders",
    ("order_id", "customer_id", "purchased_at", "delivered_at"),
    key=("order_id",),
    dates=("purchased_at", "delivered_at"),
)
ITEMS = Table(
    "order_items",
    ("order_id", "product_id", "price", "freight_value"),
    key=("order_id", "product_id"),
    amounts=("price", "freight_value"),
)
PAYMENTS = Table(
    "payments",
    ("order_id", "payment_type", "payment_value"),
    amounts=("payment_value",),
)

# In dependency order: parent tables come before their children.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS)

ORDER_CUSTOMER = Relation(ORDERS, CUSTOMERS)
ITEM_PRODUCT = Relation(ITEMS, PRODUCTS)
ITEM_ORDER = Relation(ITEMS, ORDERS)
PAYMENT_ORDER = Relation(PAYMENTS, ORDERS)

RELATIONS = (ORDER_CUSTOMER, ITEM_PRODUCT, ITEM_ORDER, PAYMENT_ORDER)

# Relationships for which the clean layer guarantees referential integrity.
FOREIGN_KEYS = (ITEM_ORDER, PAYMENT_ORDER)

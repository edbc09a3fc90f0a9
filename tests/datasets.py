"""Small test datasets. All names, ids and corrupted strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from winnowry.shop import TABLES
from winnowry.sources.tables import SCHEMAS

LOADED_AT = datetime(2024, 11, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ALL_SCHEMAS = {
    **SCHEMAS,
    "customer": "c_custkey bigint",
    "part": "p_partkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
    "events": "event_id bigint, value double",
}

# A shop dataset small enough to verify by hand. O3's customer and the product of O4's only item do not exist.
WORKED_EXAMPLE = {
    "customers": [
        ("C1", "  joão   DA silva ", "SÃ£o Paulo"),
        ("C2", "joana d'arc", "são paulo"),
        ("C2", "Joana Dup", "Sao Paulo"),
        ("C3", "M4ria!", None),
    ],
    "products": [
        ("P1", "tv 4k", "EletrÃ´nicos"),
        ("P2", "Cabo USB-C#", "eletronic"),
        ("P3", "mesa", "Móveis"),
    ],
    "orders": [
        ("O1", "C1", "2023-01-05", "2023-01-10"),
        ("O2", "C2", "2023-02-10", "2023-02-01"),
        ("O3", "C9", "2023-03-01", "2023-03-05"),
        ("O4", "C1", "2023-04-01", "2023-04-03"),
        ("O5", "C3", "2023/05/01", "2023-05-04"),
        ("O6", "C2", "1999-12-31", "2999-01-01"),
        ("O7", "C1", "2023-07-01", None),
    ],
    "order_items": [
        ("O1", "P1", "100", "10"),
        ("O1", "P2", "20", "50"),
        ("O2", "P1", "100", "10"),
        ("O2", "P3", "-5", "10"),
        ("O3", "P1", "100", "10"),
        ("O4", "P9", "100", "10"),
        ("O5", "P2", "100", "10"),
        ("O6", "P3", "5000", "900"),
        ("O7", "P1", None, "-1"),
        ("O9", "P1", "100", "10"),
    ],
    "payments": [
        ("O1", "credit_card", "180"),
        ("O2", "boleto", "0"),
        ("O3", "pix", "110"),
        ("O4", "pix", "110"),
        ("O5", "boleto", "110"),
        ("O6", "credit_card", "9000"),
        ("O7", "pix", "100"),
        ("O8", "pix", "100"),
    ],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "NULL",
    "'",
    "a' b''c",
    "ana\tmaria",
    "Ana Maria\n",
    "line\r\nbreak",
    'say "oi", ok',
    '"',
    "\\",
    "Muñoz",
    "São Paulo",
    "SÃO PAULO",
    "SÃ£o Paulo",
    "São Paulo",
    "Sao Paolo",
    "Sao Paola",
    "Ørsted",
    "Йошкар-Ола",
    "東京 ٣",
    "🙂 x",
    " Rio",
    "tv 4K",
    "Eletronic",
    "EletrÃ´nicos",
    "Maria da Silva",
    "Marla da Silva",
    "Marla da Silvas",
    "maria  da silva",
    "palavra " * 400 + "fim",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "-0.00",
    "-3.5",
    "0.00004",
    "0.00005",
    "+7",
    " 8.25 ",
    "9.",
    ".5",
    "1.5e1",
    "2E-2",
    "1e",
    ".",
    "3\n",
    "\t4",
    "٣",
    "1,5",
    "$ 5",
    "NaN",
    "Infinity",
    "1_0",
    "1.2.3",
    "12345678901234567",
    "10.123456789012345",
    "950",
]
EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "0000-00-00",
    "0000-01-01",
    "0001-01-01",
    "1999-12-31",
    "2000-01-01",
    "2023-02-30",
    "2024-02-29",
    "2023-13-01",
    "2025-01-01",
    "2025-01-02",
    "2026-01-01T10:00",
    "2023-1-5",
    "2023-01-05\n",
    " 2023-01-05",
    "2023/5/1",
    "31/12/2023",
    "31/02/2023",
    "20230105",
    "2023-01-05 10:00\nlater",
    "٢٠٢٣-٠١-٠٥",
    "PENDENTE",
]


def write(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in _ALL_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def raw_tables(**rows: Iterable[tuple]) -> dict[str, list[tuple]]:
    """Build a raw table from each feed's string columns, numbering rows in input order."""
    return {
        f"{feed}_raw": [(pos, *row, LOADED_AT) for pos, row in enumerate(feed_rows, 1)]
        for feed, feed_rows in rows.items()
    }


def to_csv_record(fields: Iterable[str | None], quote_all: bool = False) -> str:
    """Encode fields as an RFC 4180 record. Only null is written as an unquoted empty field."""

    def encode(field: str) -> str:
        needs_quotes = (
            quote_all or field == "" or any(char in field for char in '",\r\n')
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join("" if field is None else encode(field) for field in fields)


def make_issue_row(
    issue_id: int,
    code: str,
    table: str,
    column: str,
    record_id: str | None,
    status: str,
) -> tuple:
    """Build an issue log row."""
    resolved_at = LOADED_AT if status == "RESOLVED" else None
    details = (
        record_id,
        "rule",
        "HIGH",
        status,
        LOADED_AT,
        "EARLIER",
        None,
        resolved_at,
    )
    return (issue_id, code, table, column, record_id, *details)


def odd_rows() -> dict[str, list[tuple]]:
    """Generate all tables with edge-case values, null and duplicate keys, position gaps and a hot key per id column."""
    rng = random.Random(7)

    def random_id(prefix: str, cardinality: int) -> str | None:
        valid_id = f"{prefix}{rng.randrange(cardinality)}"
        malformed_ids = [None, "", valid_id.lower(), f" {valid_id} "]
        return rng.choices(
            [valid_id, f"{prefix}0", rng.choice(malformed_ids)], [55, 33, 12]
        )[0]

    def random_amount() -> str | None:
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.4
            else f"{rng.uniform(1, 90):.2f}"
        )

    def random_date() -> str | None:
        return (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.5
            else f"2023-{rng.randint(1, 4):02}-{rng.randint(1, 28):02}"
        )

    def random_timestamp() -> datetime:
        return LOADED_AT + timedelta(
            hours=12 * rng.randint(-6, 6), microseconds=rng.choice([0, 0, 1])
        )

    def random_text() -> str | None:
        return rng.choice(EDGE_CASE_TEXTS)

    row_factories = {
        "customers": lambda: (
            random_id("C", 70),
            random_text(),
            rng.choice([random_text(), "Recife"]),
        ),
        "products": lambda: (random_id("P", 40), random_text(), random_text()),
        "orders": lambda: (
            random_id("O", 120),
            random_id("C", 90),
            random_date(),
            random_date(),
        ),
        "order_items": lambda: (
            random_id("O", 130),
            random_id("P", 55),
            random_amount(),
            random_amount(),
        ),
        "payments": lambda: (
            random_id("O", 130),
            rng.choice([None, "", "pix", " PIX ", "card"]),
            random_amount(),
        ),
    }
    tables = {
        f"{feed}_raw": [
            (pos, *make_row(), random_timestamp())
            for pos in rng.sample(range(-(2**40), 2**61), 200)
        ]
        for feed, make_row in row_factories.items()
    }
    tables["payments_raw"] += [
        (pos, "O0", "pix", value, random_timestamp())
        for pos, value in enumerate(["5", "5.0", "5e0"])
    ]

    files = {
        "returns.csv": ("returns", ["order_id,why", "O1,late"]),
        "orders_only_header.csv": ("orders", ['an "unclosed header']),
        'customers "odd", name.csv': (
            "customers",
            ['"', 'C1,"",\\', ",,", "#C2,NULL, x "],
        ),
        "payments_shuffled_a.csv": ("payments", ["x", "O1,pix,1", "O2,pix,2"]),
        "payments_shuffled_b.csv": ("payments", ["x", "O2,pix,2", "O1,pix,1"]),
    }
    for table in TABLES:
        header = ",".join(table.columns)
        well_formed = [
            [to_csv_record(row_factories[table.name](), quote_all) for _ in range(40)]
            for quote_all in (False, True, False)
        ]
        well_formed[2].append(to_csv_record([None] * len(table.columns)))
        malformed = [
            "",
            "a,b",
            "a,b,c,d,",
            'a,b"c,d',
            'a,"b"c,d',
            'a,"b',
            'c",d',
            "a,b\nc,d",
        ]
        files[f"{table.name}_1.csv"] = (table.name, [header, *well_formed[0]])
        files[f"{table.name}_1_again.csv"] = (
            table.name,
            [header.upper(), *well_formed[0]],
        )
        files[f"{table.name}_2.csv"] = (table.name, ["﻿" + header, *well_formed[1]])
        files[f"{table.name}_3.csv"] = (
            table.name,
            [header, *well_formed[2][:20], *malformed, *well_formed[2][20:]],
        )
    tables["landing_records"] = []
    for name, (feed, records) in files.items():
        arrived_at, step = random_timestamp(), rng.randint(1, 3)
        tables["landing_records"] += [
            (name, step * i, feed, arrived_at, record)
            for i, record in enumerate(records)
        ]

    issue_locations = [
        ("I006", "order_items_staging", "price"),
        ("I009", "orders_staging", "purchased_at / delivered_at"),
        ("I011", "orders_staging", "customer_id"),
        ("I011", "order_items_staging", "order_id"),
        ("I011", "order_items_staging", "product_id"),
        ("I011", "payments_staging", "order_id"),
        ("X999", "elsewhere", ""),
    ]
    statuses = ["OPEN", "OPEN", "RESOLVED", "RESOLVED", "PENDING", "open"]

    def random_finding() -> tuple:
        severity = rng.choice(["HIGH", "MEDIUM", "high"])
        status = rng.choice(statuses)
        return (
            *rng.choice(issue_locations),
            random_id("O", 140),
            random_text(),
            "rule",
            severity,
            status,
            random_timestamp(),
            "STAGE",
            random_text(),
        )

    def random_orphan_record() -> tuple:
        _, child, column = rng.choice(issue_locations[2:])
        parent = {"customer_id": "customers", "product_id": "products"}.get(
            column, "orders"
        )
        ids = random_id("O", 140), random_id(parent[0].upper(), 80)
        return (
            f"{parent}_staging",
            column,
            child,
            column,
            *ids,
            random_timestamp(),
            "STAGE",
            rng.choice(statuses),
            random_text(),
        )

    def maybe_corrupt(value):
        overlong = (
            "é" * rng.choice([10, 11, 21, 51, 101]) if isinstance(value, str) else None
        )
        return rng.choices([value, None, overlong], [90, 5, 5])[0]

    tables["issue_log"] = [
        (3 * i, *random_finding(), rng.choice([None, random_timestamp()]))
        for i in range(300)
    ]
    tables["orphan_records"] = [(3 * i, *random_orphan_record()) for i in range(150)]
    tables["submitted_findings"] = 2 * [
        tuple(map(maybe_corrupt, random_finding())) for _ in range(100)
    ]
    tables["issue_reference"] = [
        ("I006", "BAD_PRICE", "old words", "HIGH", "old action", LOADED_AT),
        ("I011", None, None, None, None, None),
        ("L1", "ORDER_WITHOUT_ITEMS", "local", "urgent", None, LOADED_AT),
        ("L2", None, None, "LOW", None, LOADED_AT),
    ]

    numbers = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        500.0,
        *[float(value) for value in range(1, 30)],
    ]
    timestamps = [
        None,
        datetime(1999, 12, 31, 23),
        datetime(2025, 1, 1, 23),
        datetime(2025, 1, 2),
        LOADED_AT,
    ]
    keys = [None, *range(12)]
    tables["customer"] = tables["part"] = [(key,) for key in range(10)]
    tables["orders"] = [
        (key, rng.choice(keys), rng.choice(timestamps)) for key in range(40)
    ]
    tables["lineitem"] = [
        (rng.randrange(45), *map(rng.choice, (keys, numbers, timestamps)))
        for _ in range(90)
    ]
    tables["events"] = list(enumerate(numbers))
    return tables


DATASET_BUILDERS = {
    "worked_example": lambda: raw_tables(**WORKED_EXAMPLE),
    "odd_rows": odd_rows,
    "no_rows": dict,
}

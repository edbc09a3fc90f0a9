"""Tests that read and write CSV files on disk. The malformed records are synthetic."""

import gzip
import random
import re

import pytest

from tests.comparing import sort_rows, collect_sorted
from tests.datasets import to_csv_record
from winnowry.plans import loading
from winnowry.sources.csv_files import ingest_csv, write_csv_by_feed, split_records
from winnowry.sources.store import TableStore


def random_edge_case_fields(rng: random.Random) -> list[str | None]:
    return [
        rng.choice(
            [None, "".join(rng.choices('ab,""\n\r\\ é#\x00', k=rng.randrange(7)))]
        )
        for _ in range(3)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_file_splits(
    spark, tmp_path, tiny_splits, line_end
):
    rng = random.Random(8)
    files = {
        name: [to_csv_record(random_edge_case_fields(rng)) for _ in range(120)]
        for name in ("a.csv", "b 100%+.csv")
    }
    files["a.csv"].insert(50, to_csv_record(["a field longer than a split\n" * 40]))
    for name, records in files.items():
        (tmp_path / name).write_bytes(
            "".join(record + line_end for record in records).encode()
        )
    (tmp_path / "notes.txt").write_text("not a delivery")

    assert collect_sorted(
        split_records(spark, str(tmp_path)), "file_name", "record_no", "record_text"
    ) == sort_rows(
        (name, record_no, record)
        for name, records in files.items()
        for record_no, record in enumerate(records)
    )


def test_unclosed_quote_affects_only_its_line_and_long_quoted_field_stays_intact(
    spark, tmp_path
):
    records = [
        "header",
        '"' + "long\n" * 25_000 + '"',
        '"never closed',
        *["more"] * 25_000,
    ]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(records).encode()))
    assert collect_sorted(
        split_records(spark, str(tmp_path)), "record_no", "record_text"
    ) == sort_rows(enumerate(records))


def test_split_records_matches_sequential_parser_on_random_quoting(
    spark, tmp_path, tiny_splits
):
    field_pattern = '(?:"(?:[^"]|"")*"|[^",\n]*)'
    is_record = re.compile(f"{field_pattern}(?:,{field_pattern})*").fullmatch
    rng, expected = random.Random(10), []
    for name, unquoted_weight in {
        "dense.csv": 1,
        "mixed.csv": 20,
        "sparse.csv": 400,
    }.items():
        lines_with_quotes = [
            '"',
            'a,"b',
            'c",d',
            '",x,"',
            '""',
            '32",x',
            '"a"b',
            '"a","b"',
            '",',
        ]
        lines = rng.choices(lines_with_quotes + ["plain,line"] * unquoted_weight, k=400)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        records = []
        while lines:
            line_count = next(
                (
                    line_count
                    for line_count in range(1, len(lines) + 1)
                    if is_record("\n".join(lines[:line_count]))
                ),
                1,
            )
            records.append("\n".join(lines[:line_count]))
            lines = lines[line_count:]
        expected += [
            (name, record_no, record) for record_no, record in enumerate(records)
        ]
    assert collect_sorted(
        split_records(spark, str(tmp_path)), "file_name", "record_no", "record_text"
    ) == sort_rows(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lines_with_unbalanced_quotes_are_quarantined_and_others_are_loaded(
    spark, tmp_path, tiny_splits, line_end
):
    valid_lines = [f"P{i},Mesa,Moveis" for i in range(100)]
    malformed_lines = ['P100,TV 32",Eletronicos', 'P101,"cut off']
    lines = [
        "header",
        malformed_lines[0],
        *valid_lines[:50],
        malformed_lines[1],
        *valid_lines[50:],
        'P102,"Cabo, 2m",Eletronicos',
    ]
    for name in ("Products.CSV", "products.csv.bak"):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )

    report = loading.load_csv_quarantine(spark, str(tmp_path), f"{tmp_path}/_output")
    assert collect_sorted(report) == [("Products.CSV", 103, 2, 0, 101, False)]
    store = TableStore(spark, f"{tmp_path}/_output")
    assert collect_sorted(store.read(loading.QUARANTINE), "record_text") == sort_rows(
        zip(malformed_lines)
    )
    assert collect_sorted(store.read("products_raw"), "product_id") == sort_rows(
        (f"P{n}",) for n in [*range(100), 102]
    )
    assert collect_sorted(store.read(loading.IGNORED_FILES)) == [("products.csv.bak",)]


def test_csv_write_and_ingest_round_trip(spark, table, tmp_path):
    rng = random.Random(9)
    rows = [(f'"{i}",', *random_edge_case_fields(rng)) for i in range(3000)]
    records = [
        ("f", origin, to_csv_record(fields, rng.random() < 0.3))
        for origin, *fields in rows
    ]
    write_csv_by_feed(
        table(records, "feed string, origin string, record_text string"),
        f"{tmp_path}/out",
        ["origin"],
    )
    loaded = ingest_csv(
        spark,
        f"{tmp_path}/out/feed=f",
        ["origin", "a", "b", "c"],
        header=False,
        line_end="\n",
    )
    assert collect_sorted(loaded) == sort_rows(rows)


def test_file_load_is_atomic_and_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "payments_1.csv").write_text('anything\nO1,"",\n')
    (input_dir / "payments_2.csv").write_text('h\nO2,pix,2\nO3,pix\nO4,"cut')
    first_load = loading.load_raw_csv(spark, str(input_dir), output_dir)
    assert collect_sorted(first_load) == [
        ("payments", "payments_1.csv", 1, "O1", "", None, None)
    ]

    (input_dir / "payments_2.csv").write_text("h\nO2,pix,2\nO3,pix,3\n")
    loading.load_raw_csv(spark, str(input_dir), output_dir)
    store = TableStore(spark, output_dir)
    assert collect_sorted(store.read("payments_raw"), "row_pos", "order_id") == [
        (1, "O1"),
        (2, "O2"),
        (3, "O3"),
    ]
    assert collect_sorted(
        store.read(loading.REJECTED_FILES),
        "file_name",
        "record_no",
        "record_text",
        "reason",
    ) == [("payments_2.csv", 2, "O3,pix", "wrong_field_count")]


def test_every_data_record_is_loaded_or_quarantined_exactly_once(spark, run, data):
    result, store = run(loading.load_csv_quarantine, "odd_rows")
    loading.load_csv_quarantine(spark, data("odd_rows"), store.folder.path)
    store = TableStore(spark, store.folder.path)
    output_dfs = (loading.read_loaded_records(store), store.read(loading.QUARANTINE))
    record_keys = [collect_sorted(df, "file_name", "record_no") for df in output_dfs]
    assert collect_sorted(result, "sum(loaded)", "sum(records - loaded)") == [
        tuple(map(len, record_keys))
    ]
    assert len(set(record_keys[0] + record_keys[1])) == sum(map(len, record_keys))
    assert collect_sorted(
        store.read("orders_raw"), "count(*) = count(DISTINCT row_pos)"
    ) == [(True,)]

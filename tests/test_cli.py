import pytest

from tests.comparing import collect_sorted
from winnowry.cli import main
from winnowry.jobs import JOBS
from winnowry.sources.store import TableStore


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_persists_tables_and_result(spark, data, tmp_path, capsys):
    main(
        [
            "run",
            "clean_orders",
            data("worked_example"),
            str(tmp_path),
            "--run-date",
            "2023-02-05",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2023-02-01" in stdout and "2023-02-10" not in stdout

    main(["show", str(tmp_path)])
    assert {"clean_orders_result", "orders_staging", "issue_log"} <= set(
        capsys.readouterr().out.split()
    )
    main(["show", str(tmp_path), "issue_log", "--version", "1"])
    assert "OPEN" in capsys.readouterr().out


def test_steps_run_separately_and_reports_exclude_flagged_orders(spark, data, tmp_path):
    output_dir = str(tmp_path)
    main(
        [
            "run",
            "staging_to_clean",
            data("worked_example"),
            output_dir,
            "--steps",
            "staged",
        ]
    )
    main(
        [
            "run",
            "staging_to_clean",
            "unread",
            output_dir,
            "--steps",
            "cleaned",
            "cleaned",
            "published",
        ]
    )
    main(["run", "customer_sales_mart", output_dir, output_dir])
    store = TableStore(spark, output_dir)
    assert collect_sorted(
        store.read("issue_log").filter("status = 'OPEN'"), "record_id"
    ) == [("O3",), ("O3",), ("O4",)]
    assert collect_sorted(
        store.read("customer_sales"),
        "customer_id",
        "valid_orders",
        "excluded_orders",
        "string(paid)",
    ) == [
        ("C1", 2, 1, "280.0000"),
        ("C2", 2, 0, "8101.2800"),
        ("C3", 1, 0, "110.0000"),
    ]

    main(
        [
            "run",
            "staging_to_clean",
            "unread",
            output_dir,
            "--steps",
            "fixed",
            "refreshed",
        ]
    )
    store = TableStore(spark, output_dir)
    assert collect_sorted(store.read("issue_log").select("status").distinct()) == [
        ("RESOLVED",)
    ]
    assert collect_sorted(store.read("payments_removed"), "order_id") == [
        ("O3",),
        ("O4",),
        ("O8",),
    ]
    payment_counts = dict(
        collect_sorted(
            store.read("control_totals").filter("feed = 'payments'"),
            "step",
            "row_count",
        )
    )
    assert payment_counts == {
        "staged": 8,
        "cleaned": 7,
        "published": 6,
        "fixed": 5,
        "refreshed": 5,
    }


def test_unsupported_job_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "column_profile", "in", "out", "--policy", "retain"])
    assert "takes no --policy" in capsys.readouterr().err

"""Tests for the amount, date, text and CSV functions. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.datasets import EDGE_CASE_TEXTS, to_csv_record
from winnowry.functions import csv, dates, text
from winnowry.functions.amounts import parse_amount
from winnowry.functions.literals import to_sql_literals


def evaluate_expression(table, expression, inputs) -> dict:
    return dict(
        table([(value,) for value in inputs], "v string")
        .select("v", expression)
        .collect()
    )


def test_parse_amount_accepts_sign_exponent_and_surrounding_spaces(table):
    expected = {
        "0.40": "0.4",
        " +5. ": "5",
        "-.5": "-0.5",
        "1.5E+2": "150",
        "1.00005": "1.0001",
        "1e-9999": "0",
        "1e00001": "10",
        "1.5E+000000000002": "150",
        "1e-999999999": "0",
        "1e-" + "9" * 50: "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    assert evaluate_expression(table, parse_amount("v"), expected) == {
        raw: Decimal(value) for raw, value in expected.items()
    }


def test_parse_amount_returns_null_for_invalid_input(table):
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,5",
        "$ 1",
        "NaN",
        "1\n",
        "\t1",
        "1 1",
        "٣",
        "1e",
        "1d",
        "1e14",
        "1e" + "9" * 9,
    ]
    assert evaluate_expression(table, parse_amount("v"), invalid) == dict.fromkeys(
        invalid
    )


def test_parse_day_requires_exact_format_and_valid_date(table):
    invalid = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2023-1-5",
        "2023",
        "2023-01-05\n",
        "2023-01-05T00:00",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate_expression(table, dates.parse_day("v"), expected) == expected


def test_normalize_name_strips_disallowed_characters_before_capitalizing(table):
    expected = {
        "  joão   DA silva ": "Joao Da Silva",
        "joana d'arc": "Joana D'Arc",
        "a' b''c": "A' B''C",
        "SÃ£o Paulo": "Sao Paulo",
        "Muñoz": "Muoz",
        "Embu-Guaçu": "Embuguacu",
        "ana\tmaria 2": "Anamaria",
        "123": "",
        None: None,
    }
    assert evaluate_expression(table, text.normalize_name("v"), expected) == expected


def test_letter_after_digit_stays_lowercase(table):
    expected = {"cabo X-20ML": "Cabo X20ml", "4K tv": "4k Tv"}
    assert (
        evaluate_expression(table, text.normalize_name("v", keep_digits=True), expected)
        == expected
    )


def test_normalize_name_is_idempotent(table):
    normalized = text.normalize_name("v", keep_digits=True)
    assert evaluate_expression(
        table, text.normalize_name(normalized, keep_digits=True), EDGE_CASE_TEXTS
    ) == evaluate_expression(table, normalized, EDGE_CASE_TEXTS)


def test_only_latin_accents_are_folded(table):
    expected = {
        "Muñoz ": "munoz ",
        "São": "sao",
        "Việt": "viet",
        "Ørsted": "ørsted",
        "Йод": "йод",
        "한": "한",
    }
    assert evaluate_expression(table, text.fold_accents("v"), expected) == expected


def test_sql_literals_escape_special_characters(spark):
    values = ["it's", "back\\slash", "'); DROP TABLE x; --", "100\\%", "two\nlines"]
    assert list(spark.sql(f"SELECT {to_sql_literals(*values)}").first()) == values


CSV_FIELDS_STRATEGY = st.lists(
    st.none() | st.text('a,"\n\r\\ é🙂\x00', max_size=6), min_size=3, max_size=3
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(CSV_FIELDS_STRATEGY, st.booleans()), min_size=30, max_size=30)
)
def test_csv_fields_round_trip(table, cases):
    records_df = table(
        [(to_csv_record(fields, quote_all),) for fields, quote_all in cases],
        "record string",
    )
    decoded_df = records_df.withColumn("fields", csv.split_fields("record")).select(
        csv.is_well_formed("record", 3),
        *[csv.decode_field("fields", index) for index in range(3)],
    )
    assert [list(row) for row in decoded_df.collect()] == [
        [True, *fields] for fields, _ in cases
    ]


def test_invalid_csv_quoting_is_not_well_formed(table):
    malformed = ['a"b', '"a"b', '"a', ' "a"', '"a""', "a\nb", "a\r"]
    assert evaluate_expression(
        table, csv.is_well_formed("v"), malformed
    ) == dict.fromkeys(malformed, False)


def test_very_long_strings_do_not_overflow_the_stack(table):
    record = to_csv_record(['x"' * 100_000]) + "," * 100_000
    words = "ab " * 100_000 + "c"
    assert evaluate_expression(table, csv.is_well_formed("v"), [record])[record]
    assert evaluate_expression(
        table, text.is_regular_text("v", text.NAME_ALPHABET), [words]
    )[words]

"""Tests for column expressions, using synthetic and deliberately malformed strings."""

import itertools
import sys
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.made_up import EM_SPACE, NBSP, DST_GAP_TIMESTAMP
from zonelake.functions import csv_text, dates, keys, parsing, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on ``value`` and maps inputs to results."""

    def evaluate_expression(expression, values):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(values), pa.string())})
        )
        return dict(df.select("value", expression).collect())

    return evaluate_expression


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


@pytest.mark.parametrize("by_name", [True, False])
def test_strip_removes_only_leading_and_trailing_whitespace(evaluate, by_name):
    pads = ["", *text.WHITE_SPACE]
    values = [
        f"{a}{core}{b}" for a in pads for b in pads for core in ("", "x", "à  Å", "~ !")
    ]
    actual = evaluate(text.strip("value" if by_name else F.col("value")), values)
    assert actual == {value: value.strip() for value in values}


def test_removes_holiday_prefix(evaluate):
    expected = {
        "Dia de Finados": "Finados",
        " DIA DA Paz ": "Paz",
        "Dia d Reis": "Reis",
        f"dia do{NBSP}Trabalho": "Trabalho",
        "Dia do Dia da Paz": "Dia da Paz",
        "Dia dos Pais": "Dia dos Pais",
        "Dia  da Paz": "Dia  da Paz",
        "Bom Dia de Sol": "Bom Dia de Sol",
        "Dia de": "Dia de",
        "Dia de ": None,
        None: None,
    }
    assert evaluate(text.without_holiday_prefix("value"), expected) == expected


def test_state_and_cause_predicates(evaluate):
    states = {" sp ": True, f"SP{EM_SPACE}": True, "SPX": False, None: None}
    assert evaluate(text.is_state("value", "SP"), states) == states
    causes = {
        "FALHAS MECÂNICAS": True,
        "Falha mecânica": False,
        "falhas  mec": False,
        None: None,
    }
    assert evaluate(text.contains_ignore_case("value", "falhas mec"), causes) == causes


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_day_first_and_iso_formats(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["3/4/2030", "03/04/2030", "2030-04-03", f"{NBSP}2030-04-03\n"]
    invalid = [
        "31/02/2030",
        "2030-4-3",
        "3/4/30",
        "2030",
        "2030-04-03 10:00",
        "1/1/0000",
        "nan",
        "",
    ]
    expected = dict.fromkeys(valid, date(2030, 4, 3)) | dict.fromkeys(
        [*invalid, "x\n3/4/2030", None]
    )
    assert evaluate(parsing.parse_date("value"), expected) == expected


def test_parse_date_accepts_extra_formats(evaluate):
    expected = {"03.04.30": date(2030, 4, 3), "4/3/2030": date(2030, 3, 4), "30": None}
    assert evaluate(parsing.parse_date("value", ["dd.MM.yy"]), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {" 7.0 ": 7, "-007": -7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "+7", "7.00", "7.5", "1e3", "７", "", None]
    )
    assert evaluate(parsing.parse_integer("value"), expected) == expected


def test_parse_decimal_and_second_of_day(evaluate):
    numbers = {"1,5": Decimal("1.5"), " -0.25": Decimal("-0.25"), "3": Decimal(3)}
    numbers |= dict.fromkeys([",5", "1,", "1.000,5", "1e2", "NaN", None])
    assert evaluate(parsing.parse_decimal("value"), numbers) == numbers
    times = {
        "00:00:00": 0,
        " 23:59:59": 86_399,
        "24:00:00": None,
        "1:00:00": None,
        "10:00": None,
    }
    assert evaluate(parsing.parse_second_of_day("value"), times) == times


def test_date_arithmetic_ignores_session_time_zone(spark):
    timestamp = dates.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    df = spark.range(1).select(
        dates.month_bucket(timestamp),
        dates.seconds_between(
            dates.timestamp_ntz_literal(datetime(2024, 3, 10)), timestamp
        ),
        timestamp,
    )
    assert tuple(df.first()) == (datetime(2024, 3, 1), 9000, DST_GAP_TIMESTAMP)


def reference_split_line(line, delimiter):
    fields, rest = [], line + delimiter
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(delimiter)
        else:
            field, rest = "", rest[1:]
            while rest.startswith('""') or (rest and not rest.startswith('"')):
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('"' + delimiter):
                return None
            rest = rest[2:]
        fields.append(field)
    return fields


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_tokenize_matches_reference_for_all_short_lines(evaluate, delimiter):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a",;', repeat=length)
    ]
    tokens = csv_text.tokenize(F.col("value"), F.lit(delimiter))
    is_well_formed = ~csv_text.has_malformed_quotes(tokens, F.lit(delimiter))
    actual = evaluate(
        F.when(is_well_formed, F.transform(tokens, csv_text.unquote)), lines
    )
    assert actual == {line: reference_split_line(line, delimiter) for line in lines}


def test_tokenize_handles_very_long_quoted_field(evaluate):
    line = '"' + 'a"",' * 200_000 + '",b'
    tokens = csv_text.tokenize(F.col("value"), F.lit(","))
    assert evaluate(F.size(tokens), [line]) == {line: 2}


def test_null_tokens_require_exact_case_sensitive_match(evaluate):
    expected = dict.fromkeys(["", *csv_text.NULL_TOKENS]) | {
        "Null": "Null",
        " NA": " NA",
    }
    assert evaluate(csv_text.unless_missing("value"), expected) == expected


def test_fields_are_quoted_only_where_needed(evaluate):
    expected = {
        "a b": "a b",
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\r": '"a\r"',
        "\\": "\\",
        None: "",
    }
    assert evaluate(csv_text.format_field("value"), expected) == expected


def test_keys_are_routed_by_any_path_segment(evaluate):
    datasets = {
        "feriados/DATATRAN.csv": "accidents",
        "Feriados/x.csv": "holidays",
        "x.csv": None,
    }
    assert evaluate(keys.infer_dataset("value"), datasets) == datasets
    column_counts = {"estadual/Nacional.csv": 4, "ESTADUAL.csv": 5, "outro.csv": 6}
    assert evaluate(keys.holiday_column_count("value"), column_counts) == column_counts
    names = {
        "raw_/raw_a_raw_b.csv": "trusted_a_trusted_b.csv",
        "RAW_a.csv": "RAW_a.csv",
    }
    assert evaluate(keys.trusted_file_name("value"), names) == names


def test_label_encoding_round_trips_and_is_path_safe(evaluate):
    names = ["trusted_a-1.csv", "a/ç +%7E~*[x]{y}:=.csv"]
    assert evaluate(keys.decode_label(keys.encode_label("value")), names) == dict(
        zip(names, names)
    )
    assert all(
        evaluate(keys.encode_label("value").rlike(r"\A[\w.+~-]+\z"), names).values()
    )

"""Test accident and holiday cleaning on synthetic rows."""

from datetime import date

from tests.comparing import in_any_order, collect_sorted_rows
from tests.made_up import NBSP, table
from zonelake.accidents.cleaning import clean_accidents, refine_accidents
from zonelake.holidays import cleaning
from zonelake.holidays.names import canonicalize_names
from zonelake.holidays.quality import export_without_empty_columns


def test_clean_accidents_handles_unnormalized_missing_and_unknown_columns(spark):
    raw_df = spark.sql("SELECT '7.0', '3/4/2030', ' sp ', '116', ' x ', 'many'")
    cleaned_df = clean_accidents(
        raw_df.toDF(" Id", "data_inversa,", "uf", "Br", "obs", "pessoas")
    )
    assert cleaned_df.first().asDict() == {
        "ID": 7,
        "DATA": date(2030, 4, 3),
        "ESTADO": "sp",
        "OBS": "x",
        "PESSOAS": None,
        "MES": 4,
    }


def test_clean_accidents_omits_month_without_date_column(spark):
    assert clean_accidents(table(spark, "uf string", [("SP",)])).columns == ["ESTADO"]


def test_refine_accidents_filters_without_modifying_values(spark):
    rows = [
        (" sp ", "FALHAS MECÂNICAS"),
        ("SP", None),
        (None, "falhas mec"),
        ("SPX", "falhas mec"),
    ]
    trusted_df = table(spark, "ESTADO string, CAUSA_ACIDENTE string", rows)
    assert collect_sorted_rows(refine_accidents(trusted_df)) == rows[:1]


def test_holiday_union_fills_missing_columns_and_keeps_duplicates(spark):
    national_df = table(spark, "DATA string, DIA string", [("1/1/2030", "Paz")] * 2)
    state_df = table(spark, "ESTADO string, DIA string", [("SP", "Luta")])
    assert collect_sorted_rows(
        cleaning.union_holiday_tables([national_df, state_df])
    ) == in_any_order(
        [("1/1/2030", "Paz", None, None, None, None)] * 2
        + [(None, "Luta", None, None, "SP", None)]
    )


def test_refine_holidays_filters_only_when_state_column_exists(spark):
    national_df = table(spark, "DATA string", [("soon",)])
    assert collect_sorted_rows(
        cleaning.refine_holidays(national_df).select("DATA", "MES")
    ) == [(None, None)]
    optional_df = table(
        spark, "DATA string, ESTADO string", [("3/4/2030", "sp"), ("4/4/2030", None)]
    )
    refined_df = cleaning.refine_holidays(optional_df)
    assert collect_sorted_rows(refined_df.select("DATA", "MES")) == [
        (date(2030, 4, 3), 4)
    ]


def test_holiday_name_variants_map_to_canonical_name(spark):
    cases = [
        *[("5/12/2023", "Maré Mansa", "Maré Mansa")] * 4,
        ("5/12/2024", f" DIA DA{NBSP}MARE  MANSA", "Maré Mansa"),
        ("2025-12-05", "Dia d'Maré Mansa", "Maré Mansa"),
        ("5/12/2026", "Dia dos Amigos da Maré Mansa", "Maré Mansa"),
        ("5/12/2026", "Dia dos Amigos da Maré Mnsa", "Maré Mansa"),
        ("5/12/2023", "Festa da Maré Masna", "Maré Mansa"),
        (None, "Maré Manza", "Maré Mansa"),
        *[("25/12/2023", "Natal", "Natal")] * 2,
        ("25/12/2024", "Natl", "Natal"),
        # Similar names on different dates are not merged.
        ("7/7/2024", "Nata", "Nata"),
        ("4/12/2023", "Véspera da Maré Mansa", "Véspera da Maré Mansa"),
        *[("1/3/2023", "Fundação de Romeboco", "Fundação de Romeboco")] * 3,
        ("2/8/2023", "Dia da Fundação de Romeboca", "Fundação de Romeboca"),
        # Similar names on the same date, but both are too frequent to be typos.
        *[("9/9/2023", name, name) for name in ("Santa Rita", "Santa Rica")] * 3,
        ("5/12/2023", "Dia dos Pais", "Dia dos Pais"),
        ("5/12/2023", " ", None),
    ]
    rows = [("a.csv", day, name) for day, name, _ in cases] + [
        ("a.csv", "5/12/2023", None)
    ]
    result = canonicalize_names(table(spark, "holiday_records", rows)).collect()
    assert {row.dia: row.feast for row in result} == {
        name: canonical for _, name, canonical in cases
    }
    assert sum(row.entries for row in result) == len(cases)


def test_export_drops_all_null_columns_per_source(spark, tmp_path):
    rows = [("a.csv", "1/1/2030"), ("a.csv", None, ""), ("b.csv",), ("b.csv",)]
    export_without_empty_columns(table(spark, "holiday_records", rows), str(tmp_path))
    populated_df, all_null_df = (
        spark.read.json(f"{tmp_path}/source={name}") for name in ("a.csv", "b.csv")
    )
    assert populated_df.columns == ["data_feriado", "dia"]
    assert collect_sorted_rows(populated_df) == in_any_order(
        [("1/1/2030", None), (None, "")]
    )
    assert (all_null_df.columns, all_null_df.count()) == ([], 2)


def test_export_keeps_source_key_in_rows_when_too_long_for_partition_path(
    spark, tmp_path
):
    rows = [("ç" * 1000 + suffix, suffix) for suffix in "ab"]
    export_without_empty_columns(table(spark, "holiday_records", rows), str(tmp_path))
    exported_df = spark.read.json(str(tmp_path))
    assert collect_sorted_rows(exported_df.select("source_key", "data_feriado")) == rows
    assert exported_df.select("source").distinct().count() == 2

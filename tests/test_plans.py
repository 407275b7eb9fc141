"""Tests for the physical plan properties that queries need to scale to large inputs."""

import pytest

from tests.comparing import get_physical_plan
from zonelake.accidents.cleaning import clean_accidents, refine_accidents
from zonelake.catalogue import all_queries
from zonelake.schemas import ACCIDENT_COLUMNS
from zonelake.shop.history import status_periods
from zonelake.sources import deliveries, tables
from zonelake.workspace import materialize


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def plan(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_physical_plan(all_queries()[name](spark, data_dir))


def test_cleaning_and_refining_use_no_shuffle_or_python_udf(spark, data_dir, plan):
    accidents_df = refine_accidents(
        clean_accidents(tables.accident_records(spark, data_dir))
    )
    for plan_text in (get_physical_plan(accidents_df), plan("refine_holidays")):
        assert "Exchange" not in plan_text
        assert "Python" not in plan_text


def test_lines_are_split_once_without_shuffle(spark, data_dir):
    lines_df = tables.raw_lines(spark, data_dir)
    layouts_df = materialize(deliveries.infer_raw_layouts(lines_df))
    parsed_df = deliveries.read_columns(lines_df, layouts_df, ACCIDENT_COLUMNS)
    plan_text = get_physical_plan(refine_accidents(parsed_df).select(*ACCIDENT_COLUMNS))
    assert "hashpartitioning" not in plan_text
    assert plan_text.count("split(") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<record_id:bigint,data_inversa:string>" in plan(
        "extract_month"
    )
    revenue_plan = plan("revenue_in_display_range")
    assert "EqualTo(ativo,1)" in revenue_plan
    assert "GreaterThanOrEqual(data_atualizacao,2025-08-30T12:00)" in revenue_plan
    assert "status" not in revenue_plan


@pytest.mark.parametrize("name", ["top_orders", "top_products"])
def test_top_k_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize("name", ["top_products_by_month", "top_causes_by_state"])
def test_top_k_per_group_applies_partial_limit_before_shuffle(plan, name):
    assert "row_number(), 5, Partial" in plan(name)


@pytest.mark.parametrize("name", ["tag_holiday_accidents", "working_days_by_city"])
def test_calendar_lookups_use_equi_joins(plan, name):
    plan_text = plan(name)
    assert "NestedLoop" not in plan_text
    assert "CartesianProduct" not in plan_text


def test_status_periods_shuffles_once_without_hot_keys(spark):
    updates_df = spark.range(1000).selectExpr(
        "id AS update_id",
        "id % 100 AS id_ordem_servico",
        "id AS data_atualizacao",
        "id AS status",
    )
    assert get_physical_plan(status_periods(updates_df)).count("Exchange") == 1

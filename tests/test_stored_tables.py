"""Tests for merges, the dashboard and the database import, using synthetic data."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from tests import made_up
from tests.comparing import collect_sorted_rows
from tests.made_up import DST_GAP_TIMESTAMP, table
from zonelake.accidents.corrections import CurrentAccidents
from zonelake.shop import dashboard, panels
from zonelake.shop.history import OrdersTable
from zonelake.sources import tables

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
SHOP_ROWS = {
    "ordem_de_servicos": [
        (-5, Decimal("9999999999999999.99"), "AGUARDANDO_PEÇA ", 1, DST_GAP_TIMESTAMP),
        (7, Decimal("-0.01"), "FINALIZADO", 0, datetime(2024, 1, 1, 0, 0, 0, 123456)),
        (2**62, None, None, None, None),
    ],
    "itens_produtos": [],
    "produtos": [(1, "Óleo 😀 "), (2, None), (3, "")],
}


def test_accident_merge_is_idempotent_across_overlapping_batches(spark, tmp_path):
    records = made_up.accidents(
        {"id": "7", "uf": "SP", "mortos": "1", "received_at": EARLY},
        {"id": " 7.0", "uf": "RJ", "received_at": LATE},
        {"id": "seven"},
        {"id": "8", "uf": "MG"},
    )
    accidents = CurrentAccidents(spark, str(tmp_path))
    for batch in (records[1:3], records, records):
        accidents.merge(table(spark, "accident_records", batch))

    current_df = accidents.read().select(
        "ID", "record_id", "versions", "ESTADO", "MORTOS"
    )
    assert collect_sorted_rows(current_df) == [
        (7, 2, 2, "RJ", None),
        (8, 4, 1, "MG", None),
    ]
    assert [row.id for row in accidents.set_aside().collect()] == ["seven"]


def test_stale_updates_are_ignored_even_in_later_merges(spark, tmp_path):
    orders = OrdersTable(spark, str(tmp_path))
    orders.load(
        table(
            spark,
            "ordem_de_servicos",
            [(1, None, "a", 1, EARLY), (2, None, "b", 1, LATE)],
        )
    )

    def merge_and_collect(*updates):
        orders.merge(table(spark, "order_updates", updates))
        return collect_sorted_rows(
            orders.read().select("id_ordem_servico", "status", "action")
        )

    batch = [
        (5, 1, None, "c", 1, EARLY),
        (6, 2, None, "d", 1, EARLY),
        (7, 3, None, "e", 0, None),
    ]
    assert merge_and_collect(*batch) == [
        (1, "c", "updated"),
        (2, "b", "kept"),
        (3, "e", "inserted"),
    ]
    unchanged = [(1, "c", "kept"), (2, "b", "kept"), (3, "e", "kept")]
    assert merge_and_collect(*batch) == unchanged
    assert merge_and_collect((4, 1, None, "f", 1, EARLY)) == unchanged


def test_single_row_merge_rewrites_only_one_bucket(spark, tmp_path):
    orders = OrdersTable(spark, str(tmp_path / "orders"))
    orders.load(table(spark, "ordem_de_servicos", [(i,) for i in range(99)]))
    accidents = CurrentAccidents(spark, str(tmp_path / "accidents"))
    records = made_up.accidents(*({"id": str(i % 99)} for i in range(100)))
    accidents.merge(table(spark, "accident_records", records[1:]))

    for target, changes_df in [
        (orders, table(spark, "order_updates", [(1, 7)])),
        (accidents, table(spark, "accident_records", records[:1])),
    ]:
        files_before = set(target.read().inputFiles())
        target.merge(changes_df)
        files_after = set(target.read().inputFiles())
        assert (
            len(files_before - files_after),
            len(files_after - files_before),
            len(files_after),
        ) == (1, 1, 8)
        assert target.read().count() == 99


def test_unpublished_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    orders = OrdersTable(spark, str(tmp_path))
    orders.load(table(spark, "ordem_de_servicos", [(1, None, "a")]))
    monkeypatch.setattr(orders.store, "publish", lambda tables: None)
    orders.merge(table(spark, "order_updates", [(1, 1, None, "b")]))
    assert collect_sorted_rows(orders.read().select("status")) == [("a",)]


def test_refresh_with_schema_mismatch_keeps_previous_panels(spark, tmp_path):
    data_dir = made_up.write_data_dir(tmp_path / "data", SHOP_ROWS)
    path = str(tmp_path / "panels")
    store = dashboard.refresh_dashboard(spark, data_dir, path)
    overview_before = collect_sorted_rows(dashboard.build_overview(store))
    assert store.read("top_orders").columns == ["id_ordem_servico", "valor_total"]

    made_up.write_parquet_file(
        f"{data_dir}/produtos.parquet", "id_produto string", [("1",)]
    )
    with pytest.raises(
        ValueError, match="id_produto is string, not bigint; nome is missing"
    ):
        dashboard.refresh_dashboard(spark, data_dir, path)
    assert collect_sorted_rows(dashboard.build_overview(store)) == overview_before


def test_status_comparison_supports_case_insensitive_collation(spark):
    rows = [(1, Decimal(1), "FINALIZADO", 1), (2, Decimal(2), "finalizado", 1)]
    orders_df = table(spark, "ordem_de_servicos", rows)
    assert panels.average_ticket(orders_df).first()[0] == 1
    assert panels.average_ticket(orders_df, collation="UNICODE_CI_AI").first()[0] == 1.5
    assert collect_sorted_rows(
        panels.orders_by_status(orders_df, "UNICODE_CI_AI").drop("status")
    ) == [(2,)]

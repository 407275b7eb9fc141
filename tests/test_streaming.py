"""Tests that restart streaming queries with synthetic late, stale and duplicate input."""

import time
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_rows
from tests.made_up import SCHEMAS, accidents, table, write_parquet_file
from zonelake.sinks.snapshots import SnapshotStore
from zonelake.streaming import panels, revenue

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that adds a Parquet file to the source directory and returns its stream."""

    def append_file(table_name, rows):
        source_dir = tmp_path / "feed"
        write_parquet_file(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table_name, rows
        )
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(str(source_dir))

    return append_file


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_monthly_revenue_reflects_order_updates_and_deletes(spark, feed, out):
    def run_batch(*updates):
        query = revenue.start_monthly_revenue_stream(
            feed("order_updates", updates), out
        )
        query.awaitTermination()
        (state_operator,) = query.recentProgress[0]["stateOperators"]
        assert state_operator["operatorName"] == "stateStoreSave"
        assert "rocksdbPutCount" in state_operator["customMetrics"]
        return collect_sorted_rows(revenue.read_monthly_revenue(spark, out))

    first = (1, 1, Decimal("10.50"), "ABERTO", 1, JANUARY)
    second = (2, 2, Decimal("5.00"), "ABERTO", 1, JANUARY)
    assert run_batch(first, first, second) == [(JANUARY, 2, Decimal("15.50"))]
    moved_with_null_amount = (4, 1, None, "ABERTO", 1, FEBRUARY)
    deleted = (5, 2, Decimal("5.00"), "ABERTO", 0, JANUARY)
    assert run_batch(moved_with_null_amount, deleted) == [(FEBRUARY, 1, None)]
    undated = (6, 1, Decimal("1.00"), "ABERTO", 1, None)
    assert run_batch(second, undated) == [(FEBRUARY, 1, None)]


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_is_counted_exactly_once(
    spark, feed, out, monkeypatch, published
):
    def make_record(accident_id, cause):
        return {
            "id": accident_id,
            "uf": "SP",
            "data_inversa": "1/1/2020",
            "causa_acidente": cause,
        }

    def failing_publish(store, tables, original_publish=SnapshotStore.publish):
        if published:
            original_publish(store, tables)
        raise InterruptedError

    stream_df = feed(
        "accident_records",
        accidents(make_record("1", "Chuva"), make_record("1.0", None)),
    )
    panels.start_daily_failures_stream(stream_df, out).awaitTermination()
    feed(
        "accident_records",
        accidents(make_record("1", "Falhas mec"), make_record("2", "Chuva")),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotStore, "publish", failing_publish)
        panels.start_daily_failures_stream(stream_df, out).awaitTermination()
    panels.start_daily_failures_stream(stream_df, out).awaitTermination()
    feed("accident_records", accidents(make_record("2", "Chuva")))
    panels.start_daily_failures_stream(stream_df, out).awaitTermination()

    assert collect_sorted_rows(panels.read_panel(spark, out)) == [
        ("SP", date(2020, 1, 1), 2, 1)
    ]


def test_product_return_promotes_unchanged_product_into_top_k(spark, feed, out):
    products_df = table(spark, "produtos", [(1, "Filtro"), (2, "Filtro"), (3, "Vela")])

    def run_batch(*items):
        stream_df = feed("itens_produtos", items)
        panels.start_top_products_stream(
            stream_df, products_df, out, k=2
        ).awaitTermination()
        return collect_sorted_rows(
            panels.read_panel(spark, out).select("place", "id_produto")
        )

    assert run_batch((1, 1, 1, 9), (2, 1, 2, 5), (3, 1, 3, 5), (4, 1, 99, 50)) == [
        (1, 1),
        (2, 2),
    ]
    assert run_batch((5, 2, 1, -8)) == [(1, 2), (2, 3)]


def test_orders_stall_as_event_time_advances_and_clear_on_update(spark, feed, out):
    def run_batch(*updates):
        panels.start_stalled_orders_stream(
            feed("order_updates", updates), out
        ).awaitTermination()
        stalled_df = panels.read_stalled_orders(spark, out)
        return collect_sorted_rows(stalled_df.select("id_ordem_servico", "idle_days"))

    open_orders = [(1, 1, None, "ABERTO", 1, JANUARY), (2, 2, None, None, 1, JANUARY)]
    assert (
        run_batch(*open_orders, (3, 3, None, "CANCELADO", 1, datetime(2024, 1, 31)))
        == []
    )
    assert run_batch((4, 3, None, None, 0, datetime(2024, 1, 31, 0, 0, 1))) == [
        (1, 30),
        (2, 30),
    ]
    assert run_batch((5, 1, None, "FINALIZADO", 1, JANUARY), *open_orders) == [(2, 30)]


def test_stream_rejects_snapshots_from_another_writer(spark, feed, out):
    for _ in range(2):
        SnapshotStore(spark, out).publish({"panel": spark.range(1)})
    with pytest.raises(StreamingQueryException, match="do not belong"):
        panels.start_stalled_orders_stream(
            feed("order_updates", [(1, 1)]), out
        ).awaitTermination()

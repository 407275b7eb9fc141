"""Test sketches against their error bounds and models against baselines on held-out rows."""

import math
import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tests import made_up
from tests.comparing import connect
from zonelake.accidents import queries as accidents
from zonelake.accidents import statistics
from zonelake.models import daily_counts, order_value, robust_fit, suggestions
from zonelake.models import queries as models
from zonelake.shop import products, trends
from zonelake.shop import queries as shop
from zonelake.statements import build_statement

CUTOFF = pd.Timestamp(2026, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def read(data_dir):
    connection = connect(data_dir)
    return lambda sql: connection.execute(sql).df()


@pytest.fixture(scope="module")
def facts(read):
    return read(build_statement("accident_facts")).set_index("record_id")


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_squared_error(actual, predicted):
    return ((actual - predicted) ** 2).mean()


def assert_no_worse_than_group_rate(scored, labels, groups, is_training):
    rates = labels[is_training].groupby(groups).mean()
    held_out = labels[~is_training]
    baseline = groups[held_out.index].map(rates).fillna(labels[is_training].mean())
    predicted = scored.probability[held_out.index]
    assert scored.probability.between(0, 1).all()
    assert roc_auc(held_out, predicted) >= roc_auc(held_out, baseline) - 0.015
    assert (
        mean_squared_error(held_out, predicted)
        <= mean_squared_error(held_out, baseline) + 0.003
    )


def test_injury_model_is_no_worse_than_baseline(spark, data_dir, facts):
    scored = (
        models.predict_accident_injuries(spark, data_dir)
        .toPandas()
        .set_index("record_id")
    )
    eligible = facts.dropna(subset=["dead", "injured", "accident_date"]).query(
        "dead >= 0 <= injured"
    )
    labels = (eligible.dead + eligible.injured > 0).astype(bool)
    is_training = eligible.accident_date < CUTOFF
    assert scored.has_victims.to_dict() == labels[~is_training].to_dict()
    assert_no_worse_than_group_rate(scored, labels, eligible.crash_kind, is_training)


def test_missing_cause_model_is_no_worse_than_baseline(spark, data_dir, facts):
    scored = (
        models.score_missing_causes(spark, data_dir).toPandas().set_index("record_id")
    )
    is_training = facts.cause.notna() & (facts.accident_date < CUTOFF)
    assert (
        scored.mechanical.isna().to_dict() == facts.cause[~is_training].isna().to_dict()
    )
    labeled = facts.dropna(subset="cause")
    assert_no_worse_than_group_rate(
        scored, labeled.mechanical, labeled.crash_kind, is_training[labeled.index]
    )


def assert_no_worse_than_weekday_mean(forecasts, events, forecast_start):
    """Assert that the forecast MSE is at most 2% above that of a weekday-mean baseline.

    Both DataFrames need a ``series`` column. ``forecasts`` is dated by ``forecast_date``;
    ``events`` is dated by ``day`` and has one row per event.
    """
    counts = pd.crosstab(events.day, events.series)
    counts = counts.reindex(pd.date_range(events.day.min(), "2026-12-31"), fill_value=0)
    history = counts[counts.index < forecast_start]
    weekday_means = history.groupby(history.index.weekday).mean()
    keys = list(zip(pd.to_datetime(forecasts.forecast_date), forecasts.series))
    assert set(keys) == set(counts.loc[forecast_start:, history.any()].stack().index)
    assert forecasts.actual.tolist() == [counts.at[key] for key in keys]
    baseline = [weekday_means.at[day.weekday(), series] for day, series in keys]
    assert (forecasts.forecast >= 0).all()
    mse = mean_squared_error(forecasts.actual, forecasts.forecast)
    assert mse <= 1.02 * mean_squared_error(forecasts.actual, baseline)


def test_order_forecast_is_no_worse_than_baseline(spark, data_dir, read):
    forecasts = models.forecast_shop_orders(spark, data_dir).toPandas().assign(series=1)
    orders = read(
        "SELECT 1 AS series, data_atualizacao::DATE AS day FROM ordem_de_servicos WHERE ativo = 1"
    )
    assert_no_worse_than_weekday_mean(forecasts, orders.dropna(), CUTOFF)


def test_forecasts_do_not_leak_same_day_or_future_data(spark, tmp_path):
    days = pd.date_range("2025-10-01", "2026-01-20").repeat(2).to_pydatetime().tolist()
    spike_day = datetime(2026, 1, 10)
    failure_row = {
        "uf": "SP",
        "causa_acidente": "falhas mec",
        "data_inversa": "10/1/2026",
    }

    def run_forecast(input_dir, timestamps, accident_rows):
        tables = {
            "ordem_de_servicos": [
                (order_id, None, None, 1, timestamp)
                for order_id, timestamp in enumerate(timestamps)
            ],
            "accident_records": made_up.accidents(*accident_rows),
        }
        result = models.forecast_shop_orders(
            spark, made_up.write_data_dir(input_dir, tables)
        )
        return [row.forecast for row in sorted(result.collect())]

    baseline = run_forecast(tmp_path / "calm", days + days[::7], [])
    with_spike = run_forecast(
        tmp_path / "busy", days + days[::7] + [spike_day] * 50, [failure_row] * 20
    )
    assert with_spike[:10] == pytest.approx(baseline[:10])
    assert with_spike[10] != pytest.approx(baseline[10])


def test_order_value_model_beats_median_baseline(spark, data_dir, read):
    predictions = (
        models.estimate_order_value(spark, data_dir)
        .toPandas()
        .set_index("id_ordem_servico")
    )
    orders = read(
        """SELECT id_ordem_servico, valor_total::DOUBLE AS price, data_atualizacao,
                  count(id_item) AS n
           FROM ordem_de_servicos LEFT JOIN itens_produtos ON fk_ordem_servico = id_ordem_servico
           WHERE ativo = 1 GROUP BY ALL"""
    ).set_index("id_ordem_servico")
    is_training = orders.price.notna() & (orders.data_atualizacao < CUTOFF)
    training = orders[is_training]
    held_out = orders[~is_training]
    assert predictions.item_count.to_dict() == held_out.n.to_dict()
    assert np.isfinite(predictions.estimate).all()
    baseline = held_out.n.map(training.groupby("n").price.median()).fillna(
        training.price.median()
    )
    mae = (predictions.estimate - held_out.price).abs().mean()
    assert mae < 0.6 * (baseline - held_out.price).abs().mean()


def test_saved_price_model_generalizes_across_products_and_quantities_despite_outliers(
    spark, tmp_path
):
    cheap, expensive, mid_priced = 1, 1 + 2**40, 3
    unit_prices = {cheap: 20, expensive: 150, mid_priced: 60}
    line_items = [
        (order, [*unit_prices][order % 3], order % 4 + 1) for order in range(600)
    ]
    prices = [
        (order, Decimal(100 + units * unit_prices[item]))
        for order, item, units in line_items
    ]
    line_items += [(600, product, 1) for product in range(3000)]
    prices += [(600, Decimal(500)), (601, Decimal(10**15))]

    def build_terms(orders, items):
        items = made_up.table(spark, "itens_produtos", [(0, *item) for item in items])
        return order_value.build_order_terms(
            made_up.table(spark, "ordem_de_servicos", orders), items
        )

    model_path = str(tmp_path / "model")
    order_value.train(build_terms(prices, line_items), model_path)
    test_items = [
        (1, expensive, 3),
        (2, cheap, 2),
        (3, cheap, 63),
        (4, cheap, 64),
        (5, expensive, 64),
    ]
    predictions = order_value.predict(
        build_terms([item[:1] for item in test_items], test_items), model_path
    )
    assert dict(
        predictions.select("id_ordem_servico", "estimate").collect()
    ) == pytest.approx(
        {order: 100 + units * unit_prices[item] for order, item, units in test_items},
        rel=0.1,
    )


def make_priced_orders_with_terms(spark, num_orders):
    rng = random.Random(num_orders)
    line_items = [
        (0, n // 3, rng.randrange(40), rng.randint(0, 4)) for n in range(3 * num_orders)
    ]
    prices = [100] * num_orders
    for _, order, product, units in line_items:
        prices[order] += units * (10 + product)
    orders_df = made_up.table(
        spark, "ordem_de_servicos", [*enumerate(map(Decimal, prices))]
    )
    return order_value.build_order_terms(
        orders_df, made_up.table(spark, "itens_produtos", line_items)
    )


def test_extra_training_steps_do_not_rewrite_orders(spark, tmp_path, monkeypatch):
    terms = make_priced_orders_with_terms(spark, 500)
    rows_written = []

    def spy_parquet(writer, path, original=DataFrameWriter.parquet, **options):
        original(writer, path, **options)
        rows_written[-1] += spark.read.parquet(path).count()

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    for steps in (1, 3):
        rows_written.append(0)
        monkeypatch.setattr(order_value, "MAX_STEPS", steps)
        order_value.train(terms, str(tmp_path / f"model-{steps}"))
    assert 0 < rows_written[1] - rows_written[0] < 50


def test_fitted_prices_are_independent_of_block_size(spark, tmp_path, monkeypatch):
    terms = make_priced_orders_with_terms(spark, 30)
    prices = []
    monkeypatch.setattr(order_value, "MAX_STEPS", 3)
    for block_size in (robust_fit.SHARES_PER_BLOCK, 16):
        monkeypatch.setattr(robust_fit, "SHARES_PER_BLOCK", block_size)
        order_value.train(terms, str(tmp_path / f"model-{block_size}"))
        prices.append(
            dict(spark.read.parquet(str(tmp_path / f"model-{block_size}")).collect())
        )
    assert prices[0]["unit"] > 0
    assert prices[1] == pytest.approx(prices[0], rel=1e-9)


def test_forecast_trains_on_raw_daily_counts_and_is_robust_to_outliers(
    spark, tmp_path, monkeypatch
):
    days = [day for day in pd.date_range("2025-01-01", "2025-12-31") if day.month != 6]
    timestamps = [day.to_pydatetime() for day in days] * 20 + [
        datetime(2025, 3, 3)
    ] * 4000
    orders = [
        (order_id, None, None, 1, timestamp)
        for order_id, timestamp in enumerate(timestamps)
    ]
    labels = []

    def spy_with_weights(fitted_df, original=daily_counts._with_weights):
        labels[:] = [row.label for row in fitted_df.select("label").collect()]
        return original(fitted_df)

    monkeypatch.setattr(daily_counts, "_with_weights", spy_with_weights)
    input_dir = made_up.write_data_dir(tmp_path, {"ordem_de_servicos": orders})
    forecasts = [
        row.forecast for row in models.forecast_shop_orders(spark, input_dir).collect()
    ]
    assert (labels.count(0), labels.count(20), max(labels)) == (30, 334, 4020)
    assert forecasts == pytest.approx([20] * 365, rel=0.1)


def test_recommendations_beat_popularity_baseline(spark, data_dir, read):
    recommendations = models.recommend_products(spark, data_dir).toPandas()
    items = read(
        """SELECT id_ordem_servico, id_produto, data_atualizacao FROM itens_produtos
           JOIN produtos ON id_produto = fk_produto
           JOIN ordem_de_servicos ON id_ordem_servico = fk_ordem_servico ORDER BY id_item"""
    )
    order_counts = (
        items[items.data_atualizacao < CUTOFF]
        .groupby("id_produto")
        .id_ordem_servico.nunique()
    )
    popular = order_counts.sort_values(ascending=False, kind="stable").index
    test_items = items[items.data_atualizacao >= CUTOFF]
    held_out = test_items.groupby("id_ordem_servico").id_produto.agg(list)
    held_out = held_out[held_out.map(set).map(len) > 1]
    assert set(recommendations.id_ordem_servico) == set(held_out.index)

    hits = baseline_hits = 0
    for order, rows in recommendations.groupby("id_ordem_servico"):
        target = held_out[order][-1]
        candidates = popular.difference(set(held_out[order]) - {target}, sort=False)
        assert sorted(rows.place) == [1, 2, 3, 4, 5]
        assert set(rows.hidden_product) == {target}
        assert len(candidates.intersection(rows.id_produto)) == 5
        hits += target in set(rows.id_produto)
        baseline_hits += target in candidates[:5]
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_full_scan_of_candidate_lists(spark, tmp_path):
    rng = random.Random(6)
    training = [
        (order, item) for order in range(150) for item in rng.sample(range(24), 4)
    ]
    test_baskets = {size: rng.sample(range(24), size) for size in (1, 2, 7, 18, 22)} | {
        0: [99]
    }
    schema = "basket bigint, item bigint"
    model_path = str(tmp_path / "model")
    suggestions.train(made_up.table(spark, schema, training), model_path)
    test_rows = [
        (basket, item) for basket, items in test_baskets.items() for item in items
    ]
    actual = sorted(
        suggestions.recommend_items(
            made_up.table(spark, schema, test_rows), model_path
        ).collect()
    )

    model_rows = sorted(
        spark.read.parquet(model_path).collect(), key=lambda row: (-row.score, row.item)
    )
    for basket, items in test_baskets.items():
        candidates = (row.item for row in model_rows if row.leader in [None, *items])
        expected = [item for item in dict.fromkeys(candidates) if item not in items][:5]
        assert [row.item for row in actual if row.basket == basket] == expected


def reference_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(11), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        for step in range(k + 100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest, cost = distances.argmin(axis=1), distances.min(axis=1)
            if step < k - 1:
                centroids = np.vstack(
                    [centroids, rng.choice(points, p=cost / cost.sum())]
                )
            else:
                centroids = np.array(
                    [points[nearest == n].mean(axis=0) for n in set(nearest)]
                )
        costs.append(cost.sum())
    return min(costs)


def test_service_bases_converge_near_reference_kmeans_cost(spark, data_dir, facts):
    bases = (
        accidents.place_service_bases(spark, data_dir).toPandas().sort_values("base_no")
    )
    failures = facts.query("estado == 'SP' and mechanical and 0 < abs(latitude) <= 90")
    points = failures.query("0 < abs(longitude) <= 180")[
        ["latitude", "longitude"]
    ].to_numpy()
    centroids = bases[["latitude", "longitude"]].to_numpy()
    assert bases.base_no.tolist() == list(range(1, 9))
    assert centroids.tolist() == sorted(centroids.tolist())

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, base in enumerate(bases.itertuples()):
        in_cluster = distances.argmin(axis=1) == index
        assert base.failures == in_cluster.sum()
        assert base.squared_distance == pytest.approx(
            distances[in_cluster, index].sum()
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) <= 0.01
        )
    assert bases.squared_distance.sum() <= 1.05 * reference_kmeans_cost(points, 8)


def test_distinct_count_rollups_count_each_id_once(spark):
    records = spark.range(300_000).selectExpr(
        "string(id % 100000) AS id",
        "'SP' AS uf",
        "concat('1/1/', 2020 + id DIV 100000) AS data_inversa",
    )
    estimates = statistics.estimate_distinct_accidents(
        statistics.build_id_sketches(records)
    ).collect()
    assert [row.accidents for row in estimates] == [
        pytest.approx(100_000, rel=0.03)
    ] * 5


def test_percentiles_are_observed_prices_within_rank_error(spark, data_dir, read):
    orders = read(build_statement("filter_active_finished")).dropna(
        subset=["valor_total", "data_atualizacao"]
    )
    prices_by_month = orders.groupby(
        orders.data_atualizacao.dt.to_period("M").dt.start_time
    ).valor_total
    estimates = shop.approx_ticket_percentiles(spark, data_dir).collect()
    assert {
        row.time: row.order_count for row in estimates
    } == prices_by_month.size().to_dict()
    for row in estimates:
        prices = sorted(prices_by_month.get_group(row.time))
        for name, quantile in trends.PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(prices)), 1)
            assert (
                float(row[name])
                in prices[min_rank - 1 : math.ceil((quantile + 0.005) * len(prices))]
            )


def test_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    min_price = Decimal("9999999999000000.01")
    orders = spark.range(500_000).selectExpr(
        f"CAST(id + {min_price} AS decimal(18,2)) AS valor_total",
        "1 AS ativo",
        "'FINALIZADO' AS status",
        "DATE'2024-01-01' AS data_atualizacao",
    )
    row = trends.order_value_percentiles(orders).first()
    for name, quantile in trends.PERCENTILES.items():
        assert (row[name] - min_price) % 1 == 0
        assert float(row[name] - min_price) / 500_000 == pytest.approx(
            quantile, abs=0.003
        )


def test_finds_frequent_products_beyond_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2
                      WHEN id % 201 = 2 THEN -3 ELSE id END"""
    items = spark.range(600_000).selectExpr(f"{product_expr} AS fk_produto")
    counts = dict(products.find_frequent_products(items).collect())
    assert counts == {
        -1: pytest.approx(200_000, abs=600),
        -2: pytest.approx(6061, abs=600),
    }

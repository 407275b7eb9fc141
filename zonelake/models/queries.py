"""Train each model on a data directory's rows before a cutoff date and score the remaining rows.

Each result includes the actual value alongside the prediction, so it can also be used to evaluate
the model. Models are saved to the scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.holidays.days_off import HolidayCalendar
from zonelake.models import accident_odds, daily_counts, order_value, suggestions
from zonelake.shop.panels import filter_active_orders
from zonelake.sources import tables
from zonelake.workspace import new_scratch_path

TRAINING_CUTOFF = date(2026, 1, 1)


def predict_accident_injuries(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of injury or death for each crash on or after the cutoff."""
    examples = accident_odds.build_injury_examples(
        tables.accident_records(spark, data_dir)
    )
    model_path = new_scratch_path(spark, "injury-model")
    accident_odds.INJURY_MODEL.train(
        examples.filter(F.col("accident_date") < cutoff), model_path
    )
    scored_df = accident_odds.INJURY_MODEL.predict(
        examples.filter(F.col("accident_date") >= cutoff), model_path
    )
    return scored_df.select("record_id", "has_victims", "probability")


def score_missing_causes(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of mechanical failure for records excluded from training.

    This covers records with no cause and all records on or after the cutoff.
    """
    examples = accident_odds.build_cause_examples(
        tables.accident_records(spark, data_dir)
    )
    is_training = (
        F.col("mechanical").isNotNull() & (F.col("accident_date") < cutoff)
    ).eqNullSafe(True)
    model_path = new_scratch_path(spark, "cause-model")
    accident_odds.MECHANICAL_FAILURE_MODEL.train(
        examples.filter(is_training), model_path
    )
    scored_df = accident_odds.MECHANICAL_FAILURE_MODEL.predict(
        examples.filter(~is_training), model_path
    )
    return scored_df.select("record_id", "mechanical", "probability")


def forecast_shop_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRAINING_CUTOFF,
    last_day: date = date(2026, 12, 31),
) -> DataFrame:
    """Forecast the shop's daily orders one day ahead, from ``first_day`` to ``last_day``."""
    return daily_counts.forecast_orders(
        tables.orders(spark, data_dir),
        tables.accident_records(spark, data_dir),
        HolidayCalendar(tables.holiday_records(spark, data_dir)),
        first_day,
        last_day,
        new_scratch_path(spark, "order-count-model"),
    )


def estimate_order_value(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate prices for active orders that are unpriced or updated on or after the cutoff."""
    orders = filter_active_orders(tables.orders(spark, data_dir))
    items = tables.items(spark, data_dir)
    is_before_cutoff = F.col("data_atualizacao").cast("date") < cutoff
    is_training = (F.col("valor_total").isNotNull() & is_before_cutoff).eqNullSafe(True)
    model_path = new_scratch_path(spark, "price-model")
    order_terms = order_value.build_order_terms(orders.drop("status", "ativo"), items)
    order_value.train(order_terms.filter(is_training), model_path)
    estimates = order_value.predict(order_terms.filter(~is_training), model_path)
    return estimates.select("id_ordem_servico", "item_count", "valor_total", "estimate")


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products per order on or after the cutoff, holding out its last product."""
    basket_items = suggestions.used_products(
        tables.items(spark, data_dir),
        tables.products(spark, data_dir),
        tables.orders(spark, data_dir),
    )
    is_before_cutoff = F.col("updated_at").cast("date") < cutoff
    model_path = new_scratch_path(spark, "suggestion-model")
    suggestions.train(
        basket_items.filter(is_before_cutoff).select("basket", "item"), model_path
    )
    return suggestions.recommend_for_holdout(
        basket_items.filter(~is_before_cutoff), model_path
    ).select(
        F.col("basket").alias("id_ordem_servico"),
        "place",
        F.col("hidden").alias("hidden_product"),
        F.col("item").alias("id_produto"),
    )

"""Data quality checks for raw accident reports."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.accidents.facts import parse_facts
from zonelake.functions import string_array_literal
from zonelake.functions.dates import SECONDS_PER_DAY, first_of_month
from zonelake.functions.parsing import parse_date, parse_integer, parse_second_of_day
from zonelake.functions.text import strip
from zonelake.operators.columns import with_columns_no_pushdown, union_by_name
from zonelake.operators.joins import lookup_join, many_to_many_join, materialize_lookup
from zonelake.operators.proximity import find_close_pairs
from zonelake.schemas import RAW_ACCIDENT_FIELDS
from zonelake.settings import HOME_STATE
from zonelake.workspace import materialize

OUTCOME_COLUMNS = ("mortos", "feridos", "ilesos", "ignorados")
COUNT_COLUMNS = ("pessoas", *OUTCOME_COLUMNS, "veiculos")
MECHANICAL_CAUSE_PATTERN = "(?iu)mec[aâ]nic"


def profile_columns(
    records: DataFrame, columns: Sequence[str] = RAW_ACCIDENT_FIELDS
) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts, max length and mode per string column.

    All columns are profiled in a single scan, and values are pre-aggregated before the shuffle.
    """
    unpivoted = records.unpivot([], list(columns), "column_name", "raw")
    unpivoted = with_columns_no_pushdown(unpivoted, value=strip("raw"))
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("raw") != F.col("value")).alias("padded"),
        F.max(F.length("raw")).alias("max_length"),
    )
    placeholder_rows = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(string_array_literal(columns)).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    value_counts = union_by_name([value_counts, placeholder_rows])
    value, row_count = F.col("value"), F.col("rows")
    is_non_empty = value != ""
    profile = value_counts.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(F.when(value == "", row_count).otherwise(0)).alias("blank_count"),
        F.sum(F.when(is_non_empty, F.col("padded")).otherwise(0)).alias("padded_count"),
        F.max("max_length").alias("max_length"),
        F.count_if(is_non_empty).alias("distinct_count"),
        F.min(F.when(is_non_empty, F.struct((-row_count).alias("rank"), value))).alias(
            "top"
        ),
    )
    mode_columns = {
        "top_value": F.col("top.value"),
        "top_count": F.coalesce(-F.col("top.rank"), F.lit(0)),
    }
    return profile.withColumns(mode_columns).drop("top")


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` and violated ``rule``; valid records produce no rows.

    The rules flag values that cleaning would set to null, and inconsistent person counts.
    """
    parsed = with_columns_no_pushdown(
        records, **{name: parse_integer(name).cast("bigint") for name in COUNT_COLUMNS}
    )
    has_valid_counts = F.coalesce(
        reduce(and_, (F.col(name) >= 0 for name in COUNT_COLUMNS)), F.lit(False)
    )
    violation_conditions = {
        "bad_id": parse_integer("id", "bigint").isNull(),
        "bad_date": parse_date("data_inversa").isNull(),
        "bad_time": parse_second_of_day("horario").isNull(),
        "bad_state": F.col("uf").isNull() | ~strip("uf").rlike(r"\A[A-Za-z]{2}\z"),
        "bad_count": ~has_valid_counts,
        "people_mismatch": has_valid_counts
        & (F.col("pessoas") != reduce(add, map(F.col, OUTCOME_COLUMNS))),
    }
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return parsed.select("record_id", F.explode(violated_rules).alias("rule")).dropna(
        subset="rule"
    )


def summarize_arrival_delays(
    records: DataFrame, deadlines: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count the reports received within each deadline (in days), per accident month.

    This shows how long to wait for late-arriving data before treating a month as complete.
    """
    dated = parse_facts(records, "accident_date", "received_at").dropna()
    delay = F.datediff(F.col("received_at").cast("date"), "accident_date")
    return dated.groupBy(first_of_month("accident_date").alias("month_start")).agg(
        F.count("*").alias("reports"),
        *(F.count_if(delay <= days).alias(f"by_day_{days}") for days in deadlines),
        F.max(delay).alias("longest_delay"),
    )


def find_unmatched_mechanical_causes(
    records: DataFrame, state: str = HOME_STATE
) -> DataFrame:
    """Find causes that match ``MECHANICAL_CAUSE_PATTERN`` but not the mechanical failure filter.

    ``in_state`` is the number of rows missing from the client extract because of that wording.
    """
    candidates = records.filter(F.col("causa_acidente").rlike(MECHANICAL_CAUSE_PATTERN))
    unmatched = parse_facts(candidates, "cause", "estado", "mechanical").filter(
        "NOT mechanical"
    )
    return unmatched.groupBy("cause").agg(
        F.count("*").alias("accidents"),
        F.count_if(F.col("estado") == state.upper()).alias("in_state"),
    )


def find_duplicate_reports(
    records: DataFrame, max_km: Decimal = Decimal("0.5"), max_seconds: int = 600
) -> DataFrame:
    """Find record pairs with different accident ids that are close in place and time on one road.

    Reports are deduplicated by id, location and time before the proximity join and expanded back
    to records afterwards, so a heavily duplicated report is never compared with its own copies.
    """
    dedup_keys = ["accident_id", "estado", "br", "km", "second"]
    parsed = parse_facts(
        records,
        "record_id",
        "accident_id",
        "estado",
        "br",
        "km",
        "accident_date",
        "second_of_day",
    )
    epoch_seconds = F.unix_date("accident_date").cast(
        "bigint"
    ) * SECONDS_PER_DAY + F.col("second_of_day")
    reports = (
        parsed.dropna()
        .withColumn("second", epoch_seconds)
        .select("record_id", *dedup_keys)
    )
    reports = materialize(reports, "placed-reports")

    unique_reports = reports.groupBy(*dedup_keys).agg(
        F.min("record_id").alias("sighting_no")
    )
    unique_reports = materialize(unique_reports, "sightings")
    tolerances = {"km": max_km, "second": max_seconds}
    pairs = find_close_pairs(
        unique_reports, ["estado", "br"], tolerances, identity="accident_id"
    )
    pairs = materialize(pairs, "pairs")

    matched_reports = materialize_lookup(
        pairs.select(F.inline(F.array("a", "b"))).distinct()
    )
    matched_records = lookup_join(
        reports, matched_reports, dedup_keys, spread_by=["record_id"]
    )
    matched_records = materialize(
        matched_records.select("sighting_no", "record_id"), "copies"
    )
    for side in ("a", "b"):
        keyed_pairs = pairs.withColumn("sighting_no", F.col(side)["sighting_no"])
        side_records = matched_records.withColumnRenamed("record_id", f"{side}_record")
        pairs = many_to_many_join(
            keyed_pairs, side_records, ["sighting_no"], [f"{side}_record"]
        )
    return pairs.select(
        F.least("a_record", "b_record").alias("record_a"),
        F.greatest("a_record", "b_record").alias("record_b"),
        F.abs(F.col("a.second") - F.col("b.second")).alias("seconds_apart"),
        F.abs(F.col("a.km") - F.col("b.km")).cast("double").alias("km_apart"),
    )

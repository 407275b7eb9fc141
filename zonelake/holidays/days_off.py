"""Holiday dates and working day counts by location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions.dates import is_weekend
from zonelake.functions.parsing import parse_date
from zonelake.functions.text import tidy, normalize_upper, strip_float_suffix
from zonelake.holidays.cleaning import map_to_trusted_columns
from zonelake.operators.columns import with_columns_no_pushdown, with_global_aggregates
from zonelake.operators.joins import lookup_join, materialize_lookup
from zonelake.settings import MUNICIPAL, NATIONAL, STATE
from zonelake.workspace import materialize


def deduplicate_by_day_and_location(records: DataFrame) -> DataFrame:
    """Aggregate holidays with valid dates to one row per date and location to avoid join fan-out."""
    parsed_df = with_columns_no_pushdown(
        map_to_trusted_columns(records), holiday_date=parse_date("DATA")
    )
    return (
        parsed_df.dropna(subset="holiday_date")
        .groupBy(
            "holiday_date",
            normalize_upper("ESTADO").alias("estado"),
            strip_float_suffix(tidy("CODIGO_MUNICIPIO")).alias("codigo_municipio"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.sort_array(F.collect_set(normalize_upper("TIPO"))).alias("categories"),
        )
    )


class HolidayCalendar:
    """Distinct national, state and municipal holidays from the archive, keyed by ``day``.

    A row's category determines where it applies. Optional holidays do not count as days off.
    """

    def __init__(self, records: DataFrame):
        self._records = records.withColumn("tipo", normalize_upper("tipo"))
        # Materialize national and state holidays: the set is small and most callers reuse it.
        state = F.when(F.col("tipo") == STATE, normalize_upper("estado")).alias(
            "estado"
        )
        days = self._dated(NATIONAL, STATE).select("tipo", state, "day")
        self._days = materialize(days.distinct(), "holidays")

    def years(self) -> DataFrame:
        """Return the distinct years (``ano``) across all holiday records."""
        raw_dates = self._records.select("data_feriado").distinct()
        years = with_columns_no_pushdown(
            raw_dates, ano=F.year(parse_date("data_feriado"))
        )
        return years.select("ano").dropna().distinct()

    def national(self) -> DataFrame:
        """Return the ``day`` of each national holiday."""
        return self._days.filter(F.col("tipo") == NATIONAL).select("day")

    def of_states(self) -> DataFrame:
        """Return ``estado`` and ``day`` for each state holiday."""
        return self._days.select("estado", "day").dropna()

    def of_cities(self, municipalities: DataFrame) -> DataFrame:
        """Return ``codigo_municipio``, ``estado``, ``cidade`` and ``day`` for each municipal holiday."""
        code = strip_float_suffix(normalize_upper("codigo_municipio"))
        days = (
            with_columns_no_pushdown(self._dated(MUNICIPAL), code=code)
            .select("code", "day")
            .distinct()
        )
        return _normalize_municipalities(municipalities).join(days, "code").drop("code")

    def observed_in(self, states: DataFrame) -> DataFrame:
        """Return ``estado`` and ``day`` for the national and state holidays observed in ``states``."""
        states = states.select("estado").dropna().distinct()
        # Attach national holidays as a single array; its size is bounded by the calendar's date range.
        with_national_days = with_global_aggregates(
            states, self.national(), days=F.collect_list("day")
        )
        national = with_national_days.select("estado", F.explode("days").alias("day"))
        return national.unionByName(
            self.of_states().join(states, "estado", "left_semi")
        ).distinct()

    def observed_in_state(self, state: str) -> DataFrame:
        """Return each ``day`` that is a national holiday or a state holiday in ``state``."""
        is_observed = (F.col("tipo") == NATIONAL) | (F.col("estado") == state.upper())
        return self._days.filter(is_observed).select("day").distinct()

    def _dated(self, *categories: str) -> DataFrame:
        filtered_df = self._records.filter(F.col("tipo").isin(*categories))
        return with_columns_no_pushdown(
            filtered_df, day=parse_date("data_feriado")
        ).dropna(subset="day")


def working_days(municipalities: DataFrame, calendar: HolidayCalendar) -> DataFrame:
    """Count holidays and working days per city for each year in the calendar.

    National holidays are aggregated once for all cities, and state holidays once per state. Each
    level excludes dates already covered by a higher level to avoid double counting.
    """
    national_days = calendar.national()
    state_days = calendar.of_states()
    state_only = lookup_join(
        state_days, national_days, ["day"], ["estado"], "left_anti"
    )
    city_only = calendar.of_cities(municipalities)
    for parent_days, join_keys in (
        (national_days, ["day"]),
        (state_days, ["estado", "day"]),
    ):
        city_only = lookup_join(
            city_only, parent_days, join_keys, ["codigo_municipio"], "left_anti"
        )

    years = calendar.years().join(
        _count_days_per_year(national_days, "national"), "ano", "left"
    )
    years = years.withColumn("weekdays", _count_weekdays_in_year(F.col("ano")))
    cities = with_global_aggregates(
        _normalize_municipalities(municipalities),
        years,
        years=F.collect_list(F.struct(*years.columns)),
    )
    city_years = cities.select("codigo_municipio", "estado", F.inline("years"))
    state_counts = materialize_lookup(
        _count_days_per_year(state_only, "state", "estado")
    )
    city_years = lookup_join(
        city_years, state_counts, ["estado", "ano"], ["codigo_municipio"], "left"
    )
    city_counts = _count_days_per_year(city_only, "city", "codigo_municipio")
    city_years = city_years.join(
        city_counts, ["codigo_municipio", "ano"], "left"
    ).fillna(0)

    levels = ("national", "state", "city")
    holiday_count = sum(F.col(f"{level}_days") for level in levels)
    working_day_count = F.col("weekdays") - sum(
        F.col(f"{level}_weekdays") for level in levels
    )
    return city_years.select(
        "codigo_municipio",
        "ano",
        holiday_count.cast("int").alias("holidays"),
        working_day_count.cast("int").alias("working_days"),
    )


def _normalize_municipalities(municipalities: DataFrame) -> DataFrame:
    return municipalities.select(
        "codigo_municipio",
        normalize_upper("codigo_municipio").alias("code"),
        normalize_upper("estado").alias("estado"),
        normalize_upper("nome").alias("cidade"),
    )


def _count_days_per_year(days: DataFrame, level: str, *group_keys: str) -> DataFrame:
    return days.groupBy(*group_keys, F.year("day").alias("ano")).agg(
        F.count("*").alias(f"{level}_days"),
        F.count_if(~is_weekend("day")).alias(f"{level}_weekdays"),
    )


def _count_weekdays_in_year(year: Column) -> Column:
    first_day = F.make_date(year, F.lit(1), F.lit(1))
    last_day = F.make_date(year, F.lit(12), F.lit(31))
    return F.size(
        F.filter(F.sequence(first_day, last_day), lambda day: ~is_weekend(day))
    )

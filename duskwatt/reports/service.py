"""Rental fleet size and energy over time, based on each connection's actual service period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.energy import hour_ticks, whole_kwh
from duskwatt.functions.text import match_key
from duskwatt.operators.joins import cross_join_calendar, splittable_join
from duskwatt.operators.rates import PAIR_KEY_COLUMNS, latest_rate, with_pair_keys
from duskwatt.operators.stays import get_class_keys, build_service_periods

_MAX_DAYS_IN_MONTH = 31
_END_MONTH_EXCLUSIVE = 13
_FLEET_COUNTS = ("connections", "lights")


def _cumulative_darkness(darkness_daily: DataFrame, year: int) -> DataFrame:
    """Return one row per month of `year` with prefix sums of nights and ticks over its first 0, 1, ... 31 days."""
    day = F.try_to_date(F.concat_ws("-", F.lit(str(year)), "month_num", "day_num"))
    nights = darkness_daily.filter(
        day.isNotNull() & F.col("month_num").isNotNull()
    ).select(
        "month_num",
        F.struct("day_num", hour_ticks("darkness_hours").alias("ticks")).alias("night"),
    )

    def prefix_sums(value_expr: str) -> Column:
        return F.expr(
            f"transform(sequence(0, {_MAX_DAYS_IN_MONTH}), days -> "
            f"aggregate(filter(nights, night -> night.day_num <= days), 0L, (sum, night) -> sum + {value_expr}))"
        )

    return (
        nights.groupBy("month_num")
        .agg(F.collect_list("night").alias("nights"))
        .select(
            "month_num",
            prefix_sums("1").alias("nights_within"),
            prefix_sums("night.ticks").alias("ticks_within"),
        )
    )


def _latest_wattage_per_pair(history: DataFrame, rate_wattage: DataFrame) -> DataFrame:
    """Look up each location/equipment pair's wattage from its latest history row, regardless of status."""
    keyed_history = with_pair_keys(history).withColumn("rate1", match_key("rate_code"))
    wattage_by_rate = rate_wattage.groupBy(match_key("bill_rate").alias("rate1")).agg(
        F.max("wattage").alias("wattage")
    )
    return splittable_join(
        latest_rate(keyed_history, per=PAIR_KEY_COLUMNS), wattage_by_rate, ["rate1"]
    ).select(*PAIR_KEY_COLUMNS, "wattage")


def _service_levels(
    connections: DataFrame, calendar: DataFrame, year: int
) -> DataFrame:
    """Return one row per location/equipment pair and month of `year` in which a service period starts or ends.

    `rows` and `lights` are the counts in service at the end of month `since`, valid up to month `until` (exclusive).
    `surplus_nights` and `surplus_ticks` are the overcount from applying those counts to the whole of month `since`.
    """
    start = F.greatest("start_day", F.lit(date(year, 1, 1)))
    end = F.least("end_day", F.lit(date(year + 1, 1, 1)))
    entry = F.struct(
        F.col("month_num").cast("int"), F.struct("nights_within", "ticks_within")
    )
    darkness_by_month = calendar.agg(F.map_from_entries(F.collect_list(entry))).scalar()

    def sum_before_day(cumulative_column: str) -> Column:
        return F.get(
            F.try_element_at(darkness_by_month, F.month("day"))[cumulative_column],
            F.dayofmonth("day") - 1,
        )

    sign = F.col("sign")
    lights_delta = sign * F.zeroifnull("lights")
    deltas = {
        "rows": sign,
        "lights": lights_delta,
        "surplus_nights": sign * sum_before_day("nights_within"),
        "surplus_ticks": lights_delta * sum_before_day("ticks_within"),
    }
    # Pre-aggregate by month so each window partition has at most twelve rows, however many periods a pair has.
    monthly_deltas = (
        build_service_periods(connections)
        .filter(F.col("location_key").isNotNull() & (start < end))
        .select(
            *PAIR_KEY_COLUMNS,
            "lights",
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("day", "sign"),
        )
        .filter(F.year("day") == year)
        .withColumns(deltas)
        .groupBy(*PAIR_KEY_COLUMNS, F.month("day").alias("since"))
        .agg(*(F.sum(name).alias(name) for name in deltas))
    )
    pair_window = Window.partitionBy(*PAIR_KEY_COLUMNS).orderBy("since")
    running_window = pair_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("rows", "lights")
    }
    return monthly_deltas.withColumns(
        {
            **running_totals,
            "until": F.lead("since", default=_END_MONTH_EXCLUSIVE).over(pair_window),
        }
    )


def prorated_kwh(
    connections: DataFrame,
    history: DataFrame,
    rate_wattage: DataFrame,
    darkness_daily: DataFrame,
    year: int,
) -> DataFrame:
    """Compute each location/equipment pair's monthly energy for `year`, prorated by nights in service.

    Service periods are aggregated per pair before expanding to months, so no task has to buffer the expanded rows.
    """
    calendar = _cumulative_darkness(darkness_daily, year)
    with_wattage = _service_levels(connections, calendar, year).join(
        _latest_wattage_per_pair(history, rate_wattage), PAIR_KEY_COLUMNS, "left"
    )
    month = F.col("month_num")

    def prorate(
        count_column: str, cumulative_column: str, surplus_column: str
    ) -> Column:
        full_month_total = F.col(count_column) * F.get(
            cumulative_column, _MAX_DAYS_IN_MONTH
        )
        return full_month_total - F.when(
            month == F.col("since"), F.col(surplus_column)
        ).otherwise(0)

    nights = prorate("rows", "nights_within", "surplus_nights")
    kwh = whole_kwh("wattage", prorate("lights", "ticks_within", "surplus_ticks"))
    return (
        cross_join_calendar(with_wattage, calendar)
        .filter((month >= F.col("since")) & (month < F.col("until")) & (nights > 0))
        .select(
            *PAIR_KEY_COLUMNS,
            "month_num",
            nights.alias("nights"),
            "wattage",
            kwh.alias("est_kwh"),
        )
    )


def fleet_by_month(
    connections: DataFrame, equipment: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Count connections and lights in service on the first of each month, per equipment class, with no gaps.

    Each connection contributes a positive delta in its start month and a negative delta in its end month. The
    deltas are summed per class and month first, which avoids exploding each connection into one row per month.
    """

    def month_index(date_column: str, default_index: int) -> Column:
        """Return the index of the first reporting month that starts on or after the date."""
        elapsed = (
            (F.year(date_column) - first_month.year) * 12
            + F.month(date_column)
            - first_month.month
        )
        index = F.coalesce(
            elapsed + (F.dayofmonth(date_column) > 1).cast("int"), F.lit(default_index)
        )
        return F.greatest(F.lit(0), F.least(index, F.lit(months)))

    start_index = month_index("start_day", 0)
    end_index = F.greatest(start_index, month_index("end_day", months))
    # Pre-aggregate by month interval so even a skewed catch-all equipment id contributes few rows to the join.
    intervals = (
        build_service_periods(connections)
        .groupBy(
            "equipment_key", start_index.alias("enters"), end_index.alias("leaves")
        )
        .agg(F.count("*").alias("connections"), F.sum("lights").alias("lights"))
    )
    monthly_deltas = (
        intervals.join(get_class_keys(equipment), "equipment_key", "left")
        .selectExpr(
            "class_key",
            *_FLEET_COUNTS,
            "stack(2, enters, 1, leaves, -1) AS (index, sign)",
        )
        .groupBy("class_key", "index")
        .agg(
            *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in _FLEET_COUNTS)
        )
    )
    month_start = F.add_months(F.lit(first_month.replace(day=1)), F.col("month"))
    is_effective = F.col("index") <= F.col("month")
    return (
        monthly_deltas.withColumn(
            "month", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy("class_key", month_start.alias("month_start"))
        .agg(
            *(
                total(F.when(is_effective, F.col(name))).alias(name)
                for name in _FLEET_COUNTS
            )
        )
    )

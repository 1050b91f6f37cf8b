"""The reporting calendar (date dimension)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    last_day,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from quayside.functions import dates


def build_reporting_calendar(
    spark: SparkSession, period: dates.Period = dates.REPORTING_PERIOD
) -> DataFrame:
    """Build a calendar with one row per day, using ISO week numbers and zero-based weekdays (Monday is 0)."""
    day = col("date_id")
    days = spark.range(period.days, numPartitions=1).select(
        date_add(lit(period.start), col("id").cast("int")).alias("date_id")
    )
    return days.select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dates.month_name(day).alias("month_name"),
        weekofyear(day).alias("week"),
        weekday(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
        dates.fiscal_quarter(day).alias("fiscal_quarter"),
    )


def with_daily_volume(calendar: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add ``shipment_rows``, the number of shipment rows for each day."""
    daily_counts = shipments.groupBy(col("ship_date").alias("date_id")).agg(
        count("*").alias("shipment_rows")
    )
    return calendar.join(daily_counts, "date_id", "left").fillna(
        0, subset="shipment_rows"
    )

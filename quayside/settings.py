"""Date settings shared across jobs. Each can be overridden with a ``spark.quayside.*`` session property."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from quayside.functions.dates import REPORTING_PERIOD, Period


@dataclass(frozen=True)
class Settings:
    """The reporting period and the train/test split boundaries for the models."""

    period: Period = REPORTING_PERIOD
    delay_test_from: date = date(2024, 1, 1)
    stock_test_from: date = date(2024, 6, 1)
    stock_gap_days: int = 0

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Load settings from session properties, falling back to defaults. Dates use the ``yyyy-MM-dd`` format."""

        def get_date_conf(name: str, default: date) -> date:
            return date.fromisoformat(
                spark.conf.get(f"spark.quayside.{name}", default.isoformat())
            )

        return cls(
            period=Period(
                get_date_conf("periodStart", cls.period.start),
                get_date_conf("periodEnd", cls.period.end),
            ),
            delay_test_from=get_date_conf("delayTestFrom", cls.delay_test_from),
            stock_test_from=get_date_conf("stockTestFrom", cls.stock_test_from),
            stock_gap_days=int(
                spark.conf.get("spark.quayside.stockGapDays", str(cls.stock_gap_days))
            ),
        )

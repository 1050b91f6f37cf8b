"""Input DataFrames shared across jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from quayside.operators import stock_history, views
from quayside.operators.shaping import deduplicate
from quayside.operators.totals import ship_month_column, aggregate_totals
from quayside.settings import Settings
from quayside.sources.tables import Tables
from quayside.workspace import checkpoint_eagerly

# The shipment ID and the join keys to the calendar and dimension tables.
SHIPMENT_KEYS = (
    "shipment_id",
    "product_id",
    "supplier_id",
    "origin_warehouse_id",
    "destination_warehouse_id",
    "ship_date",
)


class Inputs(Tables):
    """Input tables with helpers for common filters and joins."""

    @cached_property
    def settings(self) -> Settings:
        """The session's reporting period and test dates."""
        return Settings.of(self.spark)

    def shipments_in_period(self) -> DataFrame:
        """Return shipments with a ship date in the reporting period."""
        return self["shipments"].filter(self.settings.period.holds("ship_date"))

    def enrich(self, shipments: DataFrame) -> DataFrame:
        """Join shipments to the supplier, product and warehouse dimensions, dropping unmatched rows."""
        return views.with_shipment_context(
            shipments, self["suppliers"], self["products"], self["warehouses"]
        )

    def enrich_once(self, shipments: DataFrame) -> DataFrame:
        """Deduplicate shipments, then join them to the dimensions as in ``enrich``."""
        dimensions = (self[name] for name in ("suppliers", "products", "warehouses"))
        return views.with_shipment_context(
            deduplicate(shipments, "shipment_id"), *dimensions, among=shipments
        )

    def enriched_shipments(self) -> DataFrame:
        """Return enriched shipments for the reporting period, including duplicates."""
        return self.enrich(self.shipments_in_period())

    def shipment_totals(self, *group_cols: str) -> DataFrame:
        """Aggregate ``enriched_shipments`` by month and ``group_cols``, checkpointed for reuse across reports."""
        return checkpoint_eagerly(
            aggregate_totals(
                self.enriched_shipments(), [ship_month_column(), *group_cols]
            )
        )

    def unique_shipments(self, *columns: str) -> DataFrame:
        """Select the keys and ``columns`` from the reporting period's shipments, then deduplicate and enrich."""
        shipments = self.shipments_in_period().select(*SHIPMENT_KEYS, *columns)
        return self.enrich_once(shipments)

    def routed_shipments(self) -> DataFrame:
        """Like ``enriched_shipments``, but skip the supplier join for reports that apply it after aggregating."""
        shipments = self.shipments_in_period()
        shipments_with_hubs = views.with_hubs(shipments, self["warehouses"])
        return views.with_product(
            shipments_with_hubs, self["products"], "shipment_id", among=shipments
        )

    def readings(self) -> DataFrame:
        """Return one stock reading per product, warehouse and day, including unknown products and warehouses."""
        return stock_history.get_daily_readings(self["inventory"])

    def with_series_context(self, df: DataFrame) -> DataFrame:
        """Join stock series rows to the product and warehouse dimensions, dropping unmatched rows."""
        return views.with_series_context(df, self["products"], self["warehouses"])

    def known_series(self, df: DataFrame) -> DataFrame:
        """Keep rows whose product and warehouse exist. Apply after filtering or aggregating to reduce join cost."""
        return self.with_series_context(df).select(df.columns)

    def current_stock(self) -> DataFrame:
        """Return the latest reading for each series, inner-joined to the product and warehouse dimensions."""
        return self.with_series_context(
            stock_history.get_latest_readings(self["inventory"])
        )

"""Attach predicted risk to shipments, then aggregate, search and filter them for the operations dashboard."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    rint,
    when,
    width_bucket,
)

from quayside.functions import risk
from quayside.functions import shipments as measure
from quayside.functions.arithmetic import null_to_zero, percent
from quayside.functions.dates import Period
from quayside.functions.shipments import DELAYED, DELIVERED, IN_TRANSIT
from quayside.operators.distributions import histogram
from quayside.operators.shaping import (
    apply_filters,
    explode_records,
    create_literal_df,
    with_global_aggregates,
)
from quayside.workspace import checkpoint_eagerly

# Shipment statuses monitored by default.
MONITORED_STATUSES = (DELIVERED, DELAYED, IN_TRANSIT)

# Fallback risk level for unscored shipments.
DEFAULT_RISK_LEVEL = "MEDIUM"

TOTAL = "TOTAL"
SCORE_BINS = 20


def attach_risk_scores(shipments: DataFrame, scores: DataFrame) -> DataFrame:
    """Join ``delay_probability`` from ``scores`` on ``shipment_id`` and derive the risk score, level and flag.

    Unscored shipments are kept, with the default risk level and a null score.
    """
    probability = col("delay_probability")
    return shipments.join(
        scores.select("shipment_id", probability), "shipment_id", "left"
    ).withColumns(
        {
            "delay_risk_score": risk.risk_score(probability),
            "risk_level": coalesce(
                risk.risk_level(probability), lit(DEFAULT_RISK_LEVEL)
            ),
            "risk_flag": risk.risk_flag(probability),
        }
    )


def filter_shipments(
    scored_df: DataFrame,
    statuses: Collection[str] | None = MONITORED_STATUSES,
    modes: Collection[str] | None = None,
    levels: Collection[str] | None = None,
    ship_period: Period | None = None,
) -> DataFrame:
    """Filter by status, transport mode, risk level and ship date. None skips a filter; an empty list matches no rows."""
    filtered_df = apply_filters(
        scored_df, status=statuses, transport_mode=modes, risk_level=levels
    )
    return (
        filtered_df
        if ship_period is None
        else filtered_df.filter(ship_period.holds("ship_date"))
    )


def search_shipments(
    scored_df: DataFrame,
    pattern: str = "",
    limit: int = 200,
    detailed: DataFrame | None = None,
) -> DataFrame:
    """Return the highest-risk shipments whose ID, supplier or route matches a case-insensitive regex.

    Only the ID and score of each match are checkpointed. Detail columns are then fetched for the top ``limit``
    matches. Pass ``detailed`` if ``scored_df`` lacks those columns.
    """
    search_cols = (col("shipment_id"), col("supplier_name"), measure.route())
    is_match = reduce(or_, (column.rlike(f"(?i){pattern}") for column in search_cols))
    matches = checkpoint_eagerly(
        scored_df.filter(is_match).select("shipment_id", "delay_risk_score")
    )
    top_rows = matches.orderBy(desc_nulls_last("delay_risk_score"), "shipment_id").take(
        limit
    )
    # Filter on literal IDs to enable predicate pushdown.
    top_shipments = apply_filters(
        scored_df if detailed is None else detailed,
        shipment_id=[row.shipment_id for row in top_rows],
    )
    details = top_shipments.select(
        "shipment_id",
        "status",
        "supplier_name",
        "product_name",
        measure.route().alias("route"),
        "transport_mode",
        "carrier_name",
        "ship_date",
        "planned_delivery_date",
        "delay_risk_score",
        "risk_level",
        "delay_days",
        "shipment_value_usd",
        "disruption_cause",
    )
    return with_global_aggregates(details, matches, total_matches=count("*"))


def count_shipments_by_risk(scored_df: DataFrame, *by: str) -> DataFrame:
    """Count shipments by risk score, level, flag and ``by``, producing about 1,000 rows per ``by`` group."""
    return scored_df.groupBy("delay_risk_score", "risk_level", "risk_flag", *by).agg(
        count("*").alias("shipments"),
        F.sum("delay_probability").alias("summed_probability"),
    )


def _count_shipments_where(condition: Column) -> Column:
    return null_to_zero(F.sum(when(condition, col("shipments"))))


def risk_level_summary(risk_counts: DataFrame) -> DataFrame:
    """Return shipment and flagged counts per risk level, including empty levels and a TOTAL row.

    ``risk_counts`` is the output of ``count_shipments_by_risk``.
    """
    level_conditions = {
        level: col("risk_level") == level for level in risk.RISK_LEVELS
    } | {TOTAL: lit(True)}
    return risk_counts.select(
        explode_records(
            {
                "risk_level": level,
                "shipments": _count_shipments_where(condition),
                "flagged": _count_shipments_where(condition & col("risk_flag")),
            }
            for level, condition in level_conditions.items()
        )
    )


def risk_score_histogram(risk_counts: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Build a score histogram per risk level from ``count_shipments_by_risk`` output, using shared bin edges."""
    return histogram(
        risk_counts, "delay_risk_score", bins, by=["risk_level"], weight="shipments"
    )


def operations_panels(risk_counts: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Build the three dashboard panels as a single DataFrame.

    ``risk_counts`` is the output of ``count_shipments_by_risk`` grouped by ``carrier_name`` and ``is_delayed``.
    ``tiles`` has a row per risk level plus TOTAL, ``carriers`` a row per non-null carrier, and ``histogram`` a row
    per level and non-empty score bin. Bins include their lower edge; the maximum score is always in the last bin.
    """
    # Bin on whole tenths so that floating-point error cannot shift a score across a bin edge.
    score_tenths = rint(col("delay_risk_score") * 10)
    score_bin = when(score_tenths == col("highest"), bins).otherwise(
        width_bucket(score_tenths, "lowest", "highest", bins)
    )
    panel_keys = [
        {"panel": "tiles", "label": col("risk_level"), "bin": 0},
        {"panel": "tiles", "label": TOTAL, "bin": 0},
        {"panel": "carriers", "label": col("carrier_name"), "bin": 0},
        {
            "panel": "histogram",
            "label": col("risk_level"),
            "bin": score_bin.cast("int"),
        },
    ]
    default_tiles = (
        {"panel": "tiles", "label": label, "bin": 0}
        for label in (*risk.RISK_LEVELS, TOTAL)
    )
    return (
        with_global_aggregates(
            risk_counts, lowest=F.min(score_tenths), highest=F.max(score_tenths)
        )
        .select("*", explode_records(panel_keys))
        .dropna(subset=["label", "bin"])
        .unionByName(
            create_literal_df(risk_counts.sparkSession, default_tiles),
            allowMissingColumns=True,
        )
        .groupBy("panel", "label", "bin")
        .agg(
            null_to_zero(F.sum("shipments")).alias("shipments"),
            bround(
                percent(_count_shipments_where(col("is_delayed")), F.sum("shipments")),
                1,
            ).alias("delay_rate_pct"),
            percent(
                F.sum("summed_probability"),
                _count_shipments_where(score_tenths.isNotNull()),
            ).alias("avg_risk_score"),
        )
    )


def carrier_risk_ranking(scored_df: DataFrame) -> DataFrame:
    """Compute each carrier's observed delay rate and average predicted risk."""
    delay_rate = bround(measure.delay_rate_pct(), 1)
    carrier_metrics = (
        scored_df.filter(col("carrier_name").isNotNull())
        .groupBy("carrier_name")
        .agg(
            count("*").alias("shipments"),
            delay_rate.alias("delay_rate_pct"),
            measure.delay_band(delay_rate).alias("delay_band"),
            (avg("delay_probability") * 100).alias("avg_risk_score"),
        )
    )
    return with_global_aggregates(
        checkpoint_eagerly(carrier_metrics), network_avg_pct=avg("delay_rate_pct")
    )

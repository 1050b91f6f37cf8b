"""DuckDB SQL equivalents of the stock forecasting feature tables."""

from quayside.plans.shared_sql import RANKED_READINGS

_FEATURES_SQL = f"""
SELECT product_id, warehouse_id, snapshot_date, stock_level,
       lag(stock_level, 1) OVER series AS stock_lag_1d, lag(stock_level, 3) OVER series AS stock_lag_3d,
       lag(stock_level, 7) OVER series AS stock_lag_7d, lag(stock_level, 14) OVER series AS stock_lag_14d,
       lag(stock_level, 30) OVER series AS stock_lag_30d,
       CASE WHEN count(*) OVER last_7 = 7 THEN avg(stock_level) OVER last_7 END AS rolling_mean_7d,
       CASE WHEN count(*) OVER last_30 = 30 THEN avg(stock_level) OVER last_30 END AS rolling_mean_30d,
       CASE WHEN count(*) OVER last_7 = 7 THEN round(stddev_samp(stock_level) OVER last_7, 6) END AS rolling_std_7d,
       CASE WHEN count(daily_demand_units) OVER last_7 = 7 THEN avg(daily_demand_units) OVER last_7 END
           AS rolling_demand_7d,
       CASE WHEN count(*) OVER last_7 = 7 THEN round(regr_slope(stock_level, -age) OVER last_7, 6) END AS stock_trend,
       stock_level / if(r.optimal_stock_level = 0, 1, r.optimal_stock_level) AS stock_to_optimal_ratio,
       if(headroom < 0, 0, headroom) AS days_to_reorder, daily_demand_units, daily_receipt_units,
       r.optimal_stock_level, r.reorder_point, lead_time_days, (isodow(snapshot_date) - 1)::INT AS day_of_week,
       day(snapshot_date)::INT AS day_of_month, month(snapshot_date)::INT AS month, day_of_month >= 25 AS is_month_end,
       is_critical, category, region, lead(stock_level, 30) OVER series AS target_stock_30d, age
FROM (
    SELECT *, (stock_level::DOUBLE - reorder_point) / if(daily_demand_units = 0, 1, daily_demand_units) AS headroom
    FROM {RANKED_READINGS}
) r JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
WINDOW series AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date),
       last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
"""

INVENTORY_TS_FEATURES = (
    f"SELECT * EXCLUDE (age) FROM ({_FEATURES_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)

STOCK_FORECAST_INPUTS = f"""
SELECT * EXCLUDE (target_stock_30d, age) REPLACE (
    coalesce(stock_lag_1d, stock_level * 1.00e0) AS stock_lag_1d,
    coalesce(stock_lag_3d, stock_level * 0.95e0) AS stock_lag_3d,
    coalesce(stock_lag_7d, stock_level * 0.90e0) AS stock_lag_7d,
    coalesce(stock_lag_14d, stock_level * 0.85e0) AS stock_lag_14d,
    coalesce(stock_lag_30d, stock_level * 0.80e0) AS stock_lag_30d,
    coalesce(rolling_mean_7d, stock_level * 0.92e0) AS rolling_mean_7d,
    coalesce(rolling_mean_30d, stock_level * 0.88e0) AS rolling_mean_30d,
    coalesce(rolling_std_7d, stock_level * 0.05e0) AS rolling_std_7d,
    coalesce(rolling_demand_7d, daily_demand_units) AS rolling_demand_7d,
    coalesce(stock_trend, -2) AS stock_trend
)
FROM ({_FEATURES_SQL}) WHERE age = 1
"""

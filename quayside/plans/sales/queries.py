"""Sales queries over a directory of tables: ``purchases`` facts with ``products`` and ``state_codes`` dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import time_literal
from quayside.sources.store import create_scratch_store
from quayside.sources.tables import read_table, table_path
from quayside.sources.upserts import with_merge_outcome
from quayside.sources.warehouse import Warehouse, get_configured_warehouse

# CTE of deduplicated order lines, joined to the product and state dimensions.
ORDER_LINES_SQL = """
sales AS (
    SELECT *, coalesce(units * unit_price::DECIMAL(24, 2), 0) AS amount
    FROM (SELECT DISTINCT * FROM purchases) LEFT JOIN products USING (product_id) LEFT JOIN state_codes USING (state)
)
"""


SALES_BY_REGION_SQL = f"""
WITH {ORDER_LINES_SQL}
SELECT region, count(DISTINCT order_id) AS orders, count(DISTINCT buyer_id) AS buyers,
       sum(amount)::DECIMAL(30, 2) AS revenue
FROM sales GROUP BY region
"""


BEST_SELLERS_SQL = f"""
WITH {ORDER_LINES_SQL}
SELECT row_number() OVER (ORDER BY coalesce(sum(units), 0) DESC, product_id)::INTEGER AS rank, product_id, title,
       coalesce(sum(units), 0)::BIGINT AS units, sum(amount)::DECIMAL(30, 2) AS revenue
FROM sales WHERE product_id IS NOT NULL GROUP BY product_id, title QUALIFY rank <= 10
"""


REVENUE_BY_CATEGORY_SQL = f"""
WITH {ORDER_LINES_SQL}
SELECT category, count(*) AS lines, sum(amount)::DECIMAL(30, 2) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS share
FROM sales GROUP BY category
"""


SALES_TREND_SQL = f"""
WITH {ORDER_LINES_SQL},
months AS (SELECT date_trunc('month', ts) AS month, sum(amount) AS amount FROM sales WHERE ts IS NOT NULL GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM months),
filled AS (
    SELECT month::DATE AS period, coalesce(amount, 0)::DECIMAL(30, 2) AS revenue,
           lag(coalesce(amount, 0)) OVER (ORDER BY month) AS previous
    FROM calendar LEFT JOIN months USING (month)
)
SELECT period, revenue, (revenue - previous)::DECIMAL(30, 2) AS revenue_change,
       CASE WHEN previous > 0 THEN revenue_change::DOUBLE / previous::DOUBLE END AS growth
FROM filled
"""


SALES_DASHBOARD_PUBLISH_SQL = f"""
WITH {ORDER_LINES_SQL},
labelled AS (
    SELECT unnest(['region', 'product', 'category', 'month']) AS panel,
           unnest([region, product_id::VARCHAR, category, strftime(ts, '%Y-%m')]) AS label, units, amount
    FROM sales WHERE ts IS NOT NULL AND product_id IS NOT NULL AND units IS NOT NULL AND unit_price IS NOT NULL
)
SELECT panel, label, count(*) AS lines, sum(units)::BIGINT AS units, sum(amount)::DECIMAL(30, 2) AS revenue
FROM labelled GROUP BY panel, label
"""


SALES_MONTHLY_UPSERT_SQL = f"""
WITH {ORDER_LINES_SQL}
SELECT date_trunc('month', ts)::DATE AS period, product_id, count(*) AS lines, coalesce(sum(units), 0)::BIGINT AS units,
       sum(amount)::DECIMAL(30, 2) AS revenue,
       CASE WHEN min(logged_at) >= '2025-03-10' THEN 'inserted' WHEN max(logged_at) >= '2025-03-10' THEN 'updated'
            ELSE 'kept' END AS outcome
FROM sales GROUP BY period, product_id
"""


WAREHOUSE_ROUND_TRIP_SQL = f"""
WITH {ORDER_LINES_SQL}
SELECT ts::DATE AS day, state, count(*) AS lines, sum(amount)::DECIMAL(30, 2) AS revenue, max(ts) AS last_sale
FROM sales GROUP BY day, state
"""

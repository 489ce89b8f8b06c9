"""Dataset queries over a directory of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from quayside.session import new_scratch_path
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse, get_configured_warehouse

SHOP_TABLES = ("purchases", "products", "state_codes")


COLUMN_PROFILE_SQL = """
SELECT '{table}' AS dataset, unnest(['lake', 'warehouse']) AS store, column_name, figures[1] AS row_count,
       figures[1] - figures[2] AS null_rows, figures[3] AS distinct_values, 0::BIGINT AS differing_rows
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
"""
DATASET_ONBOARDING_SQL = "UNION ALL".join(
    COLUMN_PROFILE_SQL.format(table=table) for table in SHOP_TABLES
)

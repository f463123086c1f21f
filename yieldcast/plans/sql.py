"""Running a user's SQL over named tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Weekly valid supply per audience cell in a campaign window against the
# weekly share of the deals targeting that cell, written the way an analyst
# would: current line versions by window, flags inline, both sides
# aggregated before the join.
CELL_CAMPAIGN_SUPPLY_SQL = """
WITH current_lines AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY loaded_at DESC) AS version
  FROM inventory_log
),
valid AS (
  SELECT * FROM current_lines
  WHERE version = 1
    AND NOT coalesce(ctr_simulated > 0.35, false)
    AND NOT coalesce(imp_velocity_per_hr > 400, false)
    AND NOT coalesce(revenue_inr = 0 AND impressions_served > 0, false)
),
supply AS (
  SELECT week_start, user_segment, device_type, CAST(sum(impressions_available) AS BIGINT) AS weekly_available
  FROM valid
  WHERE week_start BETWEEN DATE'2024-10-14' AND DATE'2024-11-30'
  GROUP BY week_start, user_segment, device_type
),
current_deals AS (
  SELECT *, row_number() OVER (PARTITION BY rfp_id ORDER BY updated_at DESC) AS version
  FROM rfp_commitments
),
demand AS (
  SELECT target_segment, target_device, CAST(sum(committed_impressions) AS BIGINT) AS committed
  FROM current_deals WHERE version = 1
  GROUP BY target_segment, target_device
)
SELECT s.week_start, s.user_segment, s.device_type, s.weekly_available,
       CAST(coalesce(d.committed div 6, 0) AS BIGINT) AS weekly_committed
FROM supply s
LEFT JOIN demand d ON d.target_segment = s.user_segment AND d.target_device = s.device_type
"""


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run `text` in Spark's SQL dialect with each keyword argument as a table of that name.

    The names hold for this statement only: it is analysed before returning, so its plan
    refers to the DataFrames themselves, and temporary views of the session that had
    these names are there again afterwards.
    """
    catalog = spark.catalog
    hidden = {name: spark.table(name) for name in tables if catalog.tableExists(name) and catalog.getTable(name).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        result = spark.sql(text)
        result.schema
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)
    return result

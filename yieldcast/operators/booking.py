"""Advertiser commitments against audience cells: targeting, overbooking, labels.

A deal (RFP) may be recorded several times; its *current* revision is the one
with the latest `updated_at`. Deal targets are compared with log cells exactly
as stored; a null target matches no cell. Both sides are aggregated to one row
per cell before they are joined, and adaptive execution broadcasts whichever
side its runtime statistics show to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators.reports import CELL, HEALTHY_PCT, segment_analysis
from yieldcast.operators.traffic import campaign_window, latest_version, valid_traffic
from yieldcast.sources.tables import DEAL_COLUMNS

TARGET = ("target_segment", "target_device")

OVERBOOKED = "OVERBOOKED ⚠"
SAFE = "SAFE ✓"


def current_deals(deals: DataFrame) -> DataFrame:
    """The latest revision of every deal, with the 10 stored columns."""
    return latest_version(deals.select(*DEAL_COLUMNS), "rfp_id", "updated_at")


def _targets_cell(targets: DataFrame) -> list:
    return [targets[t] == F.col(c) for t, c in zip(TARGET, CELL)]


def overbooking_check(
    log: DataFrame, deals: DataFrame, start: str, end: str, weeks: int = 6
) -> DataFrame:
    """Each cell's weekly supply in [start, end] against its deals' weekly share.

    weekly_committed is the cell's total committed volume integer-divided by
    `weeks`; deal dates are ignored. Deals are summed per cell first, so two
    deals on one cell never duplicate its supply.
    """
    supply = campaign_window(log, start, end).groupBy("week_start", *CELL).agg(
        F.sum("impressions_available").cast("long").alias("weekly_available")
    )
    demand = current_deals(deals).groupBy(*TARGET).agg(
        F.sum("committed_impressions").cast("long").alias("_committed")
    )
    joined = supply.join(demand, _targets_cell(demand), "left")
    committed = F.coalesce(F.expr(f"_committed div {int(weeks)}"), F.lit(0)).cast("long")
    out = joined.select("week_start", *CELL, "weekly_available", committed.alias("weekly_committed"))
    net = F.col("weekly_available") - F.col("weekly_committed")
    out = out.withColumn("net_available", net).withColumn(
        "booking_status", F.when(F.col("net_available") < 0, OVERBOOKED).otherwise(SAFE)
    )
    return out.orderBy(
        F.col("week_start").asc_nulls_last(), F.col("user_segment").asc_nulls_last(), F.col("device_type").asc_nulls_last()
    )


def rfp_match(log: DataFrame, deals: DataFrame, healthy: float = HEALTHY_PCT) -> DataFrame:
    """Marks each cell with the deals that target it and tiers it rfp / healthy / other."""
    return matched_cells(segment_analysis(log), deals, healthy)


def matched_cells(cells: DataFrame, deals: DataFrame, healthy: float = HEALTHY_PCT) -> DataFrame:
    """`rfp_match` for cells from `segment_analysis`."""
    cells = cells.select(*CELL, "avg_str_pct")
    ids = current_deals(deals).groupBy(*TARGET).agg(F.collect_set("rfp_id").alias("_ids"))
    joined = cells.join(ids, _targets_cell(ids), "left")
    matched = F.col("_ids").isNotNull() & (F.size("_ids") > 0)
    label = F.when(matched, F.concat(F.lit("✓ "), F.array_join(F.sort_array("_ids"), ", "))).otherwise("—")
    tier = F.when(matched, "rfp").when(F.col("avg_str_pct") >= healthy, "healthy").otherwise("other")
    return joined.select(*CELL, "avg_str_pct", label.alias("rfp_match"), tier.alias("tier"))


def segment_revenue_estimate(log: DataFrame) -> DataFrame:
    """Per cell: supply × rounded mean row sell-through × rounded mean CPM / 1000,
    truncated toward zero. An estimate, not the summed reported revenue."""
    return estimated_revenue(segment_analysis(log))


def estimated_revenue(cells: DataFrame) -> DataFrame:
    """`segment_revenue_estimate` for cells from `segment_analysis`."""
    # whole numbers of the rounded means' last digits, so that truncation is exact
    est = F.expr(
        "(CAST(total_avail AS DECIMAL(18, 0)) * CAST(avg_str_pct AS DECIMAL(8, 3)) * CAST(avg_cpm AS DECIMAL(10, 3))) DIV 100000"
    )
    return cells.select(*CELL, "total_avail", "avg_str_pct", "avg_cpm", est.cast("long").alias("estimated_revenue_inr"))


def label(code: str) -> F.Column:
    """A dimension code as a display label: underscores become spaces, each
    space-separated word is capitalised (news_enthusiast → News Enthusiast)."""
    return F.initcap(F.translate(F.col(code), "_", " "))


def display_labels(log: DataFrame) -> DataFrame:
    """Distinct cells of valid traffic with their display labels."""
    cells = valid_traffic(log).select(*CELL).distinct()
    return cells.select(*CELL, label("user_segment").alias("segment_label"), label("device_type").alias("device_label"))

"""Weekly history across ad servers and across report dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions import rules
from yieldcast.functions.rounding import as_decimal, ratio
from yieldcast.operators.traffic import latest_version, valid_traffic


def combined_weekly_history(log: DataFrame, export: DataFrame) -> DataFrame:
    """Weekly history of valid traffic on both ad servers.

    `export` has the parsed lines of the second server's files. Each server has its
    own rule for a line's current row: the latest load here, the last place in the
    files there (greatest file name, then line number). Their line ids are unrelated,
    so each is settled before the rows are put together.
    """
    measures = ["week_start", "impressions_available", "impressions_served", "revenue_inr", "cpm_inr"]
    placed = export.withColumn("_place", F.struct("file_name", "line_no"))
    second = latest_version(placed, "log_id", "_place").filter(~rules.is_flagged())
    both = valid_traffic(log).select(*measures, F.lit(False).alias("_second")).unionByName(second.select(*measures, F.lit(True).alias("_second")))
    weeks = both.groupBy("week_start").agg(
        F.sum("impressions_available").alias("avail"),
        F.sum("impressions_served").alias("served"),
        F.sum(as_decimal("revenue_inr")).cast("double").alias("revenue"),
        F.avg("cpm_inr").alias("avg_cpm"),
        F.coalesce(F.sum(F.when(F.col("_second"), F.col("impressions_available"))), F.lit(0)).alias("_export"),
    )
    share = F.when(F.col("avail") != 0, ratio(F.col("_export") * F.lit(100), F.col("avail")))
    return weeks.select(
        "week_start", "avail", "served", "revenue", "avg_cpm",
        F.when(F.col("avail") != 0, ratio(F.col("served"), F.col("avail"))).alias("sell_through"),
        share.alias("export_share_pct"),
    )


def report_history(log: DataFrame) -> DataFrame:
    """The weekly report as it stood on the first of every month.

    A version of a line counts in the reports after its load, up to the one that sees
    the next version. It is added to the first of them and taken off the first one
    after them, so the log is read once and a version makes two changes at most,
    however many reports it is in. Reports are the running totals of these changes,
    one row per week and month.
    """
    def seen_from(loaded_at):
        return F.add_months(F.trunc(loaded_at, "month"), 1)

    following = F.lead("loaded_at").over(Window.partitionBy("log_id").orderBy("loaded_at"))
    counts = ~rules.is_flagged()
    versions = log.withColumn("_next", following).select(
        "week_start",
        F.explode(F.filter(F.array(
            F.struct(seen_from("loaded_at").alias("report_date"), F.lit(1).alias("sign")),
            F.struct(seen_from("_next").alias("report_date"), F.lit(-1).alias("sign")),
        ), lambda c: c["report_date"].isNotNull())).alias("_c"),
        counts.alias("_counts"),
        "impressions_available", "impressions_served", "revenue_inr",
    )
    sign = F.when(F.col("_counts"), F.col("_c.sign")).otherwise(0)

    def change(value):
        return F.coalesce(F.sum(value * sign), F.lit(0))

    served, revenue = F.col("impressions_served"), as_decimal("revenue_inr")
    changes = versions.groupBy("week_start", F.col("_c.report_date").alias("report_date")).agg(
        F.sum(sign).alias("lines"),
        change(F.col("impressions_available")).alias("avail"),
        change(served).alias("served"),
        change(served.isNotNull().cast("int")).alias("has_served"),
        change(revenue).alias("revenue"),
        change(revenue.isNotNull().cast("int")).alias("has_revenue"),
    )
    # a row per week and month from here on
    last = F.max("report_date").over(Window.partitionBy())
    by_week = Window.partitionBy("week_start").orderBy("report_date")
    upto = F.add_months(F.coalesce(F.lead("report_date").over(by_week), F.add_months("_last", 1)), -1)
    names = ["lines", "avail", "served", "has_served", "revenue", "has_revenue"]
    totals = changes.withColumn("_last", last).select(
        "week_start", "report_date", upto.alias("_upto"), *[F.sum(c).over(by_week).alias(c) for c in names]
    )
    held = totals.filter("lines > 0").withColumn("report_date", F.explode(F.sequence("report_date", "_upto", F.expr("INTERVAL 1 MONTH"))))
    return held.select(
        "report_date", "week_start", F.col("lines").cast("long").alias("valid_lines"), F.col("avail").cast("long").alias("avail"),
        F.when(F.col("has_served") > 0, F.col("served")).cast("long").alias("served"),
        F.when(F.col("has_revenue") > 0, F.col("revenue")).cast("double").alias("revenue"),
    )

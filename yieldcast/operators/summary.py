"""Weekly summary of the log, and the reports that need no single lines.

The summary has a row per week, ad unit, device, segment and traffic class, with
exact sums and counts of current lines. It is some thousand times smaller than the
log, and reports over weeks, units or cells add up its rows instead of reading
and settling the log again. Sums are decimals, so lines can be taken off again
without leaving a trace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.rounding import as_decimal, ratio, rounded_ratio
from yieldcast.operators import reports as R
from yieldcast.operators.traffic import flagged_current

KEYS = ["week_start", "ad_unit", "device_type", "user_segment", "is_ivt_flag"]
#: Each total with its log column and the count of lines that have a value there.
TOTALS = {
    "avail": ("impressions_available", "avail_lines"),
    "served": ("impressions_served", "served_lines"),
    "revenue": ("revenue_inr", "revenue_lines"),
    "cpm_sum": ("cpm_inr", "cpm_lines"),
    "rate_sum": ("sell_through_rate", "rate_lines"),
    "ctr_sum": ("ctr_simulated", "ctr_lines"),
}
WHOLE = ("avail", "served")
#: What a line brings to the summary.
LINE_COLUMNS = [*KEYS, *(column for column, _ in TOTALS.values())]
EXACT = "decimal(28,8)"


def line_changes(lines: DataFrame) -> DataFrame:
    """What flagged lines add to the summary (`sign` 1) or take off it (-1), a row per group."""
    sign = F.col("sign")
    sums, counts = [], []
    for total, (column, count) in TOTALS.items():
        value = F.col(column) if total in WHOLE else as_decimal(column)
        sums.append(F.coalesce(F.sum(F.when(sign > 0, value).otherwise(-value)), F.lit(0)).alias(total))
        counts.append(F.coalesce(F.sum(F.when(value.isNotNull(), sign)), F.lit(0)).alias(count))
    return lines.groupBy(*KEYS).agg(F.sum(sign).alias("line_count"), *sums, *counts)


def summed_changes(changes: DataFrame) -> DataFrame:
    """The summary that a set of changes leads to. Groups left without lines are gone;
    a total over only nulls is null."""
    names = ["line_count", *TOTALS, *(count for _, count in TOTALS.values())]
    sums = changes.groupBy(*KEYS).agg(*[F.sum(n).alias(n) for n in names]).filter("line_count > 0")
    totals = [
        F.when(F.col(count) > 0, F.col(total)).cast("long" if total in WHOLE else EXACT).alias(total)
        for total, (_, count) in TOTALS.items()
    ]
    return sums.select(*KEYS, "line_count", *totals, *(count for _, count in TOTALS.values()))


def weekly_summary(log: DataFrame) -> DataFrame:
    """The summary of a whole log, from one pass over it."""
    return summed_changes(line_changes(flagged_current(log).withColumn("sign", F.lit(1))))


def _valid(summary: DataFrame) -> DataFrame:
    return summary.filter("is_ivt_flag = 0")


def _mean(total: str, count: str, factor: int = 1, where: Column | None = None) -> Column:
    """factor × mean, rounded to 2 places on the exact sum."""
    chosen = [F.col(c) if where is None else F.when(where, F.col(c)) for c in (total, count)]
    return rounded_ratio(F.sum(chosen[0]).cast(EXACT) * F.lit(factor), F.sum(chosen[1]), 2)


def history(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unrounded weekly history of valid traffic, as `reports.weekly_history` gives it."""
    weeks = _valid(summary).groupBy(*keys, "week_start").agg(
        F.sum("avail").alias("avail"),
        F.sum("served").alias("served"),
        F.sum("revenue").cast("double").alias("revenue"),
        ratio(F.sum("cpm_sum"), F.sum("cpm_lines")).alias("avg_cpm"),
    )
    return weeks.withColumn("sell_through", ratio(F.col("served"), F.col("avail")))


def segments(summary: DataFrame) -> DataFrame:
    """Supply, mean row sell-through % and mean CPM per audience cell, as `reports.segment_analysis`."""
    cells = _valid(summary).groupBy(*R.CELL).agg(
        F.sum("avail").alias("total_avail"),
        _mean("rate_sum", "rate_lines", factor=100).alias("avg_str_pct"),
        _mean("cpm_sum", "cpm_lines").alias("avg_cpm"),
    )
    return R.sort_report(cells, [("avg_cpm", "desc")], R.CELL)


def cpm_matrix(summary: DataFrame, devices: Sequence[str] = ("mobile", "desktop", "tablet")) -> DataFrame:
    """Segment × device matrix of mean CPM, as `reports.cpm_pivot`."""
    means = [_mean("cpm_sum", "cpm_lines", where=F.col("device_type") == d).alias(d) for d in devices]
    return _valid(summary).groupBy("user_segment").agg(*means)


def traffic_classes(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Valid and flagged line counts per group."""
    def lines(flag: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("is_ivt_flag") == flag, F.col("line_count"))), F.lit(0))

    return summary.groupBy(*keys).agg(lines(0).alias("valid"), lines(1).alias("flagged"))

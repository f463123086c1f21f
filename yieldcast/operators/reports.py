"""Report aggregates over the delivery log.

Every report starts from the current version of each line and, unless it is
about invalid traffic itself, keeps valid lines only. All groupings map to a
partial (map-side) plus final hash aggregation, so a hot ad unit or week is
pre-aggregated in every task before the shuffle.

Three different "average sell-through" figures exist and are kept apart:
ratio of sums (weekly, cell and unit performance, weekly history), mean of the
stored row rates (segment analysis, log summary) and mean of weekly ratios
(pricing benchmarks, KPIs, trend). Mean CPM is never weighted by impressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions import rules
from yieldcast.functions.rounding import as_decimal, ratio, round_mean, round_pct_of_sums, round_sum
from yieldcast.operators.traffic import current_rows, flagged_current, valid_traffic

CELL = ("user_segment", "device_type")

# Sell-through grades of the weekly report, in percent.
HEALTHY_PCT = 78.0
WATCH_PCT = 65.0


def _sum_long(c: str) -> Column:
    return F.sum(F.col(c)).cast("long")


def _round_extreme(agg: Column, digits: int) -> Column:
    return F.round(agg.cast("decimal(18,8)"), digits).cast("double")


def sort_report(df: DataFrame, by: Sequence[tuple[str, str]], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Order a report by (column, "asc" | "desc") pairs, then by the tie-break keys.

    Nulls sort last in both directions, so a missing figure never heads a
    ranking; the tie-break keys (usually the group key) make the order total.
    """
    order = []
    for name, direction in by:
        c = F.col(name)
        order.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    order.extend(F.col(k).asc_nulls_last() for k in tiebreak)
    return df.orderBy(*order)


def _performance(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Supply, sales, ratio-of-sums sell-through, mean CPM and revenue per group."""
    return valid.groupBy(*keys).agg(
        _sum_long("impressions_available").alias("total_available"),
        _sum_long("impressions_served").alias("total_served"),
        round_pct_of_sums("impressions_served", "impressions_available", 2).alias("sell_through_pct"),
        round_mean("cpm_inr", 2).alias("avg_cpm_inr"),
        round_sum("revenue_inr", 0).alias("total_revenue_inr"),
    )


def weekly_sell_through(log: DataFrame) -> DataFrame:
    """Per delivery week of valid traffic: supply, sales, sell-through %, mean CPM, revenue."""
    return _performance(valid_traffic(log), ["week_start"]).orderBy("week_start")


def unit_weekly_sell_through(log: DataFrame) -> DataFrame:
    """weekly_sell_through for every (week, ad unit)."""
    return _performance(valid_traffic(log), ["week_start", "ad_unit"]).orderBy("week_start", "ad_unit")


def segment_performance(log: DataFrame) -> DataFrame:
    """Per audience cell of valid traffic, highest rounded mean CPM first."""
    perf = _performance(valid_traffic(log), list(CELL)).select(
        *CELL,
        F.col("total_available").alias("segment_inventory"),
        F.col("total_served").alias("segment_served"),
        F.col("sell_through_pct").alias("avg_sell_through_pct"),
        "avg_cpm_inr",
        "total_revenue_inr",
    )
    return sort_report(perf, [("avg_cpm_inr", "desc")], CELL)


def ad_unit_performance(log: DataFrame) -> DataFrame:
    """Per ad unit of valid traffic, highest revenue first."""
    perf = _performance(valid_traffic(log), ["ad_unit"]).select(
        "ad_unit",
        "total_available",
        "sell_through_pct",
        "avg_cpm_inr",
        F.col("total_revenue_inr").alias("revenue_inr"),
    )
    return sort_report(perf, [("revenue_inr", "desc")], ["ad_unit"])


def cpm_distribution(log: DataFrame) -> DataFrame:
    """Lowest, mean and highest CPM per ad unit of valid traffic, with line counts."""
    agg = valid_traffic(log).groupBy("ad_unit").agg(
        _round_extreme(F.min("cpm_inr"), 2).alias("min_cpm"),
        round_mean("cpm_inr", 2).alias("avg_cpm"),
        _round_extreme(F.max("cpm_inr"), 2).alias("max_cpm"),
        F.count(F.lit(1)).alias("observations"),
    )
    return sort_report(agg, [("avg_cpm", "desc")], ["ad_unit"])


def ivt_impact(log: DataFrame) -> DataFrame:
    """Flagged against unflagged current lines: counts, served, revenue, mean CTR %."""
    return flagged_current(log).groupBy("is_ivt_flag").agg(
        F.count(F.lit(1)).alias("row_count"),
        _sum_long("impressions_served").alias("impressions_affected"),
        round_sum("revenue_inr", 0).alias("revenue_inr"),
        round_mean("ctr_simulated", 2, factor=100).alias("avg_ctr_pct"),
    )


def log_summary(log: DataFrame) -> DataFrame:
    """One row: lines, flagged lines and share, supply, revenue, mean valid row sell-through."""
    cur = flagged_current(log)
    flagged = F.col("is_ivt_flag") == 1
    return cur.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(flagged).alias("flagged_rows"),
        ratio(F.count_if(flagged) * F.lit(100), F.count(F.lit(1))).alias("flagged_pct"),
        _sum_long("impressions_available").alias("total_available"),
        F.sum(as_decimal("revenue_inr")).cast("double").alias("total_revenue_inr"),
        F.avg(F.when(~flagged, F.col("sell_through_rate"))).alias("avg_valid_sell_through"),
    )


def ivt_share(log: DataFrame) -> DataFrame:
    """Valid and flagged line counts and percentages; both classes always present."""
    return class_shares(flagged_current(log).agg(
        F.count_if(F.col("is_ivt_flag") == 0).alias("valid"),
        F.count_if(F.col("is_ivt_flag") == 1).alias("flagged"),
    ))


def class_shares(totals: DataFrame) -> DataFrame:
    """A row per traffic class from one row with the counts `valid` and `flagged`."""
    total = F.col("valid") + F.col("flagged")
    classes = F.array(
        *[
            F.struct(F.lit(c).alias("line_class"), F.col(c).alias("row_count"),
                     ratio(F.col(c) * F.lit(100), total).alias("pct"))
            for c in ("valid", "flagged")
        ]
    )
    return totals.select(F.inline(classes))


def ivt_rate_by_unit(log: DataFrame, by: str = "ad_unit") -> DataFrame:
    """Per ad unit: valid and flagged line counts and the flagged share of lines."""
    cur = flagged_current(log)
    agg = cur.groupBy(by).agg(
        F.count_if(F.col("is_ivt_flag") == 0).alias("valid_rows"),
        F.count_if(F.col("is_ivt_flag") == 1).alias("flagged_rows"),
    )
    return with_ivt_rate(agg)


def with_ivt_rate(counts: DataFrame) -> DataFrame:
    """Add the flagged share of `valid_rows` and `flagged_rows` in percent."""
    rate = ratio(F.col("flagged_rows") * F.lit(100), F.col("valid_rows") + F.col("flagged_rows"))
    return counts.withColumn("ivt_rate_pct", F.coalesce(rate, F.lit(0.0)))


def ivt_rule_breakdown(log: DataFrame) -> DataFrame:
    """Current lines by the combination of rules that fire: count, served, revenue."""
    cur = current_rows(log).select(
        rules.ctr_rule().alias("ctr_rule"),
        rules.velocity_rule().alias("velocity_rule"),
        rules.unbillable_rule().alias("unbillable_rule"),
        "impressions_served",
        "revenue_inr",
    )
    return cur.groupBy("ctr_rule", "velocity_rule", "unbillable_rule").agg(
        F.count(F.lit(1)).alias("line_count"),
        _sum_long("impressions_served").alias("served"),
        F.sum(as_decimal("revenue_inr")).cast("double").alias("revenue_inr"),
    )


def weekly_history(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unrounded weekly history of valid traffic per group, the forecast's input.

    avail, served, revenue are sums; avg_cpm a plain mean; sell_through the
    fraction served / avail. One row per (keys, week) with valid lines.
    """
    agg = valid_traffic(log).groupBy(*keys, "week_start").agg(
        F.sum("impressions_available").cast("long").alias("avail"),
        F.sum("impressions_served").cast("long").alias("served"),
        F.sum(as_decimal("revenue_inr")).cast("double").alias("revenue"),
        F.avg("cpm_inr").alias("avg_cpm"),
    )
    return agg.withColumn("sell_through", ratio(F.col("served"), F.col("avail")))


def cell_weekly_history(log: DataFrame) -> DataFrame:
    """weekly_history per audience cell (segment, device)."""
    return weekly_history(log, CELL)


def segment_analysis(log: DataFrame) -> DataFrame:
    """Per cell: supply, mean row sell-through % and mean CPM, highest CPM first."""
    agg = valid_traffic(log).groupBy(*CELL).agg(
        F.sum("impressions_available").cast("long").alias("total_avail"),
        round_mean("sell_through_rate", 2, factor=100).alias("avg_str_pct"),
        round_mean("cpm_inr", 2).alias("avg_cpm"),
    )
    return sort_report(agg, [("avg_cpm", "desc")], CELL)


def top_segments(log: DataFrame, k: int = 10) -> DataFrame:
    """The k cells of segment_analysis with the highest mean CPM, ranked from 1.

    A top-k over the cells: Spark keeps k rows per task and merges them.
    """
    cells = segment_analysis(log)
    top = sort_report(cells, [("avg_cpm", "desc")], CELL).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("avg_cpm").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in CELL])
    )
    return top.select(rank.cast("int").alias("cpm_rank"), *CELL, "total_avail", "avg_str_pct", "avg_cpm")


def cpm_pivot(log: DataFrame, devices: Sequence[str] = ("mobile", "desktop", "tablet")) -> DataFrame:
    """Segment × device matrix of mean CPM (2 dp); empty cells stay null.

    The device values are given, so Spark pivots without a distinct pass.
    """
    valid = valid_traffic(log)
    aggs = [
        round_mean(F.when(F.col("device_type") == F.lit(d), F.col("cpm_inr")), 2).alias(d) for d in devices
    ]
    return valid.groupBy("user_segment").agg(*aggs)


def sell_through_by_week(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unrounded weekly sell-through percentage (ratio of sums) of valid traffic."""
    agg = valid_traffic(log).groupBy(*keys, "week_start").agg(
        F.sum("impressions_served").alias("_served"), F.sum("impressions_available").alias("_avail")
    )
    return weekly_pct(agg, "_served", "_avail", keys)


def weekly_pct(weeks: DataFrame, served: str = "served", avail: str = "avail", keys: Sequence[str] = ()) -> DataFrame:
    """Sell-through percentage of weekly rows that have their sums."""
    return weeks.select(*keys, "week_start", ratio(F.col(served) * F.lit(100), F.col(avail)).alias("sell_through_pct"))


def sell_through_bands(log: DataFrame, healthy: float = HEALTHY_PCT, watch: float = WATCH_PCT) -> DataFrame:
    """Each week's sell-through % graded healthy (≥ 78), watch (≥ 65) or low."""
    return graded_weeks(sell_through_by_week(log), healthy, watch)


def graded_weeks(weeks: DataFrame, healthy: float = HEALTHY_PCT, watch: float = WATCH_PCT) -> DataFrame:
    """Add each week's grade to its sell-through %."""
    pct = F.col("sell_through_pct")
    band = F.when(pct >= healthy, "healthy").when(pct >= watch, "watch").when(pct.isNotNull(), "low")
    return weeks.withColumn("band", band)


def sell_through_kpis(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, peak and lowest weekly sell-through % (values, not dates)."""
    return weekly_extremes(sell_through_by_week(log, keys), keys)


def weekly_extremes(weeks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, highest and lowest of weekly sell-through %."""
    pct = F.col("sell_through_pct")
    return weeks.groupBy(*keys).agg(
        F.avg(pct).alias("mean_pct"), F.max(pct).alias("peak_pct"), F.min(pct).alias("lowest_pct")
    )


def sell_through_trend(log: DataFrame, keys: Sequence[str] = (), target: float = HEALTHY_PCT) -> DataFrame:
    """Each week's sell-through % beside the mean over all weeks and the target."""
    return weeks_and_target(sell_through_by_week(log, keys), keys, target)


def weeks_and_target(weeks: DataFrame, keys: Sequence[str] = (), target: float = HEALTHY_PCT) -> DataFrame:
    """Add the mean over all weeks and the target to weekly sell-through %.

    The mean is a window over weekly rows only (one per week and key), so
    its partition is bounded by the calendar, not by the log.
    """
    mean = F.avg("sell_through_pct").over(Window.partitionBy(*keys))
    return weeks.select(
        *keys, "week_start", "sell_through_pct", mean.alias("mean_pct"), F.lit(float(target)).alias("target_pct")
    )


def pricing_benchmarks(history: DataFrame, keys: Sequence[str] = (), q: float = 0.75) -> DataFrame:
    """Over weekly rows: mean weekly CPM, mean weekly sell-through, and the exact
    linearly interpolated q-quantile of weekly CPM (the PMP floor)."""
    return history.groupBy(*keys).agg(
        F.avg("avg_cpm").alias("hist_avg_cpm"),
        F.avg("sell_through").alias("hist_avg_sell_through"),
        F.percentile("avg_cpm", F.lit(q)).alias("pmp_floor_cpm"),
        F.count(F.lit(1)).alias("weeks"),
    )


def site_pricing_benchmarks(log: DataFrame) -> DataFrame:
    """Site-wide pricing benchmarks from the weekly history of valid traffic."""
    return pricing_benchmarks(weekly_history(log))


def unit_pricing_benchmarks(log: DataFrame) -> DataFrame:
    """Pricing benchmarks per ad unit from each unit's weekly history."""
    return pricing_benchmarks(weekly_history(log, ["ad_unit"]), ["ad_unit"])


def _elasticity_points(log: DataFrame) -> DataFrame:
    """Valid lines with price `_x` and sell-through % `_y`; lines lacking either
    have no `_x`, so that the regression skips them but their group keeps a row."""
    rate = F.col("sell_through_rate")
    return valid_traffic(log).withColumns({"_x": F.when(rate.isNotNull(), F.col("cpm_inr")), "_y": rate * F.lit(100.0)})


def correlation(y: Column, x: Column) -> Column:
    """Pearson's r over pairs, null if either is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _line_fit(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    x, y = F.col("_x"), F.col("_y")
    return points.groupBy(*keys).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        correlation(y, x).alias("r"),
        F.regr_count(y, x).alias("n"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
        F.regr_avgx(y, x).alias("_mean"),
    )


def price_elasticity(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Least squares of row sell-through % on CPM over all valid lines: slope,
    intercept, Pearson r and the number of points. No sample is taken."""
    return fitted_line(log, keys).select(*keys, "slope", "intercept", "r", "n")


def fitted_line(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """price_elasticity with the range of prices that it was fitted on."""
    return _line_fit(_elasticity_points(log), keys)


def unit_price_elasticity(log: DataFrame) -> DataFrame:
    """price_elasticity per ad unit; units whose lines all lack a price or rate have n = 0."""
    return price_elasticity(log, ["ad_unit"])


def elasticity_trend_line(log: DataFrame, keys: Sequence[str] = (), points: int = 100) -> DataFrame:
    """The fitted line at `points` evenly spaced prices from the lowest to the highest CPM."""
    return line_points(fitted_line(log, keys), keys, points)


def line_points(line: DataFrame, keys: Sequence[str] = (), points: int = 100) -> DataFrame:
    """Evenly spaced points of a line from `fitted_line`; none where nothing was fitted."""
    fit = line.filter(F.col("n") > 0)
    step = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    grid = fit.select(*keys, "slope", "intercept", "_lo", "_hi", step)
    price = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return grid.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        price.alias("cpm_inr"),
        (F.col("intercept") + F.col("slope") * price).alias("fitted_sell_through_pct"),
    )


def cpm_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentile CPM per ad unit of valid traffic.

    A mergeable quantile sketch per group (relative rank error 1 / accuracy),
    so hot units are summarised map-side and nothing is sorted.
    """
    q = F.percentile_approx("cpm_inr", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = valid_traffic(log).groupBy("ad_unit").agg(F.count("cpm_inr").alias("observations"), q.alias("_q"))
    return agg.select(
        "ad_unit",
        "observations",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def velocity_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-velocity percentiles per device over all current lines."""
    v = F.col("imp_velocity_per_hr")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = current_rows(log).groupBy("device_type").agg(
        F.count(v).alias("observations"), F.count_if(v > F.lit(400.0)).alias("above_400"), q.alias("_q")
    )
    return agg.select(
        "device_type",
        "observations",
        "above_400",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])],
    )


def log_quality_report(log: DataFrame, lag_days: int = 21) -> DataFrame:
    """Per delivery week of the stored log, all rows: raw rows, exact repeats,
    corrected lines, late loads, value-rule breaks and null counts.

    Rows equal in (log_id, loaded_at) are identical, so distinct rows are
    distinct (log_id, loaded_at) pairs. They are counted on sorted rows of three
    columns, as a hash table of lines would take several times the memory. All
    other counts need a row per week and task.
    """
    measures = [
        "impressions_served",
        "revenue_inr",
        "cpm_inr",
        "sell_through_rate",
        "ctr_simulated",
        "imp_velocity_per_hr",
    ]
    late_from = F.date_add("week_start", lag_days).cast("timestamp_ntz")
    any_null = F.lit(False)
    for m in measures:
        any_null = any_null | F.col(m).isNull()
    counts = {
        "raw_rows": F.count(F.lit(1)),
        "late_rows": F.count_if(F.col("loaded_at") >= late_from),
        "served_over_available": F.count_if(F.col("impressions_served") > F.col("impressions_available")),
        "zero_supply": F.count_if(F.col("impressions_available") == 0),
        "null_segment": F.count_if(F.col("user_segment").isNull()),
        "null_device": F.count_if(F.col("device_type").isNull()),
        "null_measures": F.count_if(any_null),
    }
    rows = log.groupBy("week_start").agg(*[c.alias(name) for name, c in counts.items()])

    loaded, before, first = F.col("loaded_at"), F.col("_before"), F.col("_first")
    line = Window.partitionBy("week_start", "log_id").orderBy(F.col("loaded_at").asc_nulls_last())
    sorted_rows = log.select("week_start", "log_id", "loaded_at").select(
        "week_start", "loaded_at", F.lag("loaded_at").over(line).alias("_before"), F.first("loaded_at").over(line).alias("_first")
    )
    lines = sorted_rows.groupBy("week_start").agg(
        F.count_if(loaded.isNotNull() & (before.isNull() | (loaded != before))).alias("versions"),
        F.count_if((before == first) & (loaded != before)).alias("corrected_lines"),
    )
    both = rows.unionByName(lines, allowMissingColumns=True).groupBy("week_start").agg(
        *[F.sum(name).alias(name) for name in [*counts, "versions", "corrected_lines"]]
    )
    return both.select(
        "week_start",
        "raw_rows",
        (F.col("raw_rows") - F.col("versions")).alias("exact_repeats"),
        "corrected_lines",
        *list(counts)[1:],
    )


def weekly_restatement(log: DataFrame, cutoff: str) -> DataFrame:
    """How each week's valid served impressions and revenue changed through lines
    loaded at or after `cutoff`.

    The log is read once. Of each line, the latest row on either side of the cutoff is
    kept, by a window whose map-side group limit leaves two rows per line and task.
    The early one makes the as-of view, and the later of the two the final view.
    """
    early = F.col("loaded_at") < F.to_timestamp_ntz(F.lit(cutoff))
    side = Window.partitionBy("log_id", "_early").orderBy(F.col("loaded_at").desc())
    newest = log.withColumn("_early", early).withColumn("_n", F.row_number().over(side)).filter("_n = 1")
    following = F.lead("loaded_at").over(Window.partitionBy("log_id").orderBy("loaded_at"))
    valid = newest.withColumn("_last", following.isNull()).filter((F.col("_early") | F.col("_last")) & ~rules.is_flagged())

    def total(value: Column, view: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(view), value)), F.lit(0))

    served, revenue = F.col("impressions_served"), as_decimal("revenue_inr")
    both = valid.groupBy("week_start").agg(
        total(served, "_early").cast("long").alias("served_as_of"),
        total(served, "_last").cast("long").alias("served_final"),
        total(revenue, "_early").alias("_rev_as_of"),
        total(revenue, "_last").alias("_rev_final"),
    )
    served_as_of, served_final = F.col("served_as_of"), F.col("served_final")
    rev_as_of, rev_final = F.col("_rev_as_of"), F.col("_rev_final")
    return both.select(
        "week_start",
        served_as_of.alias("served_as_of"),
        served_final.alias("served_final"),
        (served_final - served_as_of).alias("served_change"),
        rev_as_of.cast("double").alias("revenue_as_of"),
        rev_final.cast("double").alias("revenue_final"),
        (rev_final - rev_as_of).cast("double").alias("revenue_change"),
    )

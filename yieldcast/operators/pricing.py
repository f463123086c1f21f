"""Prices against what sold at them: floors, response bands, weekends, recommendations.

Reports that compare lines with a figure of their own group do not read the log
twice: valid traffic is first reduced to one row per ad unit, week and price, which
is stored and then serves both the figure and the comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions import rules
from yieldcast.functions.rounding import as_decimal, ratio
from yieldcast.operators.reports import CELL, _elasticity_points, _line_fit, correlation, pricing_benchmarks
from yieldcast.operators.traffic import latest_version, valid_traffic

#: Prices this close to a floor meet it: both are means of decimals kept as doubles.
NEAR = 1e-9


def at_or_above(price: Column, floor: Column) -> Column:
    """Whether a price meets a floor; null if either is missing."""
    return price >= floor * F.lit(1.0 - NEAR)


def weekly_prices(log: DataFrame, keys: Sequence[str] = ("ad_unit",)) -> DataFrame:
    """Valid traffic by key, week and price: lines, supply, sales, and the revenue of lines with known sales."""
    served = F.col("impressions_served")
    return valid_traffic(log).groupBy(*keys, "week_start", "cpm_inr").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("impressions_available").alias("avail"),
        F.sum(served).alias("served"),
        F.sum(F.when(served.isNotNull(), as_decimal("revenue_inr"))).alias("revenue"),
    )


def price_history(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The weekly mean CPM and sell-through of `weekly_prices` rows, as pricing_benchmarks takes them."""
    priced = F.col("cpm_inr").isNotNull()
    weeks = prices.groupBy(*keys, "week_start").agg(
        ratio(F.sum(as_decimal("cpm_inr") * F.col("lines")), F.sum(F.when(priced, F.col("lines")))).alias("avg_cpm"),
        F.sum("served").alias("_served"),
        F.sum("avail").alias("_avail"),
    )
    return weeks.select(*keys, "week_start", "avg_cpm", ratio(F.col("_served"), F.col("_avail")).alias("sell_through"))


def floor_clearance(prices: DataFrame) -> DataFrame:
    """Per ad unit and floor (its mean weekly CPM, or the P75 of them): past sales, and
    those at prices that meet the floor.

    `prices` is the stored output of weekly_prices. Floors are one row per ad unit.
    """
    floors = pricing_benchmarks(price_history(prices, ["ad_unit"]), ["ad_unit"]).select(
        "ad_unit",
        F.explode(F.create_map(F.lit("average"), F.col("hist_avg_cpm"), F.lit("p75"), F.col("pmp_floor_cpm"))).alias("floor_basis", "floor_cpm"),
    )
    sold = prices.filter(F.col("cpm_inr").isNotNull() & F.col("served").isNotNull()).select("ad_unit", "cpm_inr", "served", "revenue")
    meets = at_or_above(F.col("cpm_inr"), F.col("floor_cpm"))
    zero = F.lit(0)
    out = floors.join(sold, "ad_unit", "left").groupBy("ad_unit", "floor_basis", "floor_cpm").agg(
        F.coalesce(F.sum("served"), zero).cast("long").alias("served"),
        F.coalesce(F.sum(F.when(meets, F.col("served"))), zero).cast("long").alias("served_at_floor"),
        F.coalesce(F.sum(F.when(meets, F.col("revenue"))).cast("double"), F.lit(0.0)).alias("revenue_at_floor_inr"),
    )
    cleared = F.when(F.col("served") != 0, ratio(F.col("served_at_floor") * F.lit(100), F.col("served")))
    return out.select("ad_unit", "floor_basis", "floor_cpm", "served", "served_at_floor", cleared.alias("cleared_pct"), "revenue_at_floor_inr")


def price_response_grid(log: DataFrame, band: int = 5) -> DataFrame:
    """Valid lines with a price and a sell-through rate, counted per device in bands of
    `band` INR and `band` percentage points. Edges are exact: a value on one starts its band."""
    def lower(value: Column) -> Column:
        return (F.floor(value / F.lit(band)) * band).cast("long")

    points = valid_traffic(log).filter(F.col("cpm_inr").isNotNull() & F.col("sell_through_rate").isNotNull())
    return points.groupBy(
        "device_type",
        lower(as_decimal("cpm_inr")).alias("cpm_from"),
        lower(as_decimal("sell_through_rate") * F.lit(100)).alias("sell_through_from"),
    ).agg(F.count(F.lit(1)).alias("line_count"))


def weekend_pricing(daily: DataFrame, cut: float = 0.12) -> DataFrame:
    """Weekend against weekday prices, sell-through and price response, per ad unit and
    (with a null ad_unit) over all units, and the sell-through points that a price
    lower by `cut` would gain. Units and totals come from one pass over the report."""
    current = latest_version(daily, "line_id", "loaded_at").filter(~rules.is_flagged())
    served, avail = F.col("impressions_served"), F.col("impressions_available")
    lines = current.select(
        "ad_unit",
        F.when(F.weekday("delivery_date") >= 5, "weekend").otherwise("weekday").alias("day_type"),
        "cpm_inr",
        "impressions_served",
        "impressions_available",
        F.when(avail != 0, F.try_divide(F.lit(100.0) * served, avail)).alias("_pct"),
    )
    x, y = F.col("cpm_inr"), F.col("_pct")
    out = lines.groupingSets([["ad_unit", "day_type"], ["day_type"]], "ad_unit", "day_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg(x).alias("avg_cpm"),
        ratio(F.sum(served) * F.lit(100), F.sum(avail)).alias("sell_through_pct"),
        F.regr_slope(y, x).alias("slope"),
        correlation(y, x).alias("r"),
    )
    return out.withColumn("cut_gain_points", F.lit(-cut) * F.col("avg_cpm") * F.col("slope"))


def price_recommendation(log: DataFrame) -> DataFrame:
    """Per ad unit, the price in its past range that earns most per available impression,
    given the fitted line of sell-through on price.

    The yield p × (intercept + slope × p) / 100 is a parabola, so the best price is its
    top or an end of the range.
    """
    fit = _line_fit(_elasticity_points(log), ["ad_unit"]).filter(F.col("slope").isNotNull())

    def earned(price: Column) -> Column:
        return price * (F.col("intercept") + F.col("slope") * price) / F.lit(100.0)

    top = F.when(F.col("slope") < 0, F.least(F.greatest(-F.col("intercept") / (F.lit(2.0) * F.col("slope")), "_lo"), "_hi"))
    fit = fit.withColumn("_top", F.coalesce(top, F.col("_lo")))
    best = F.lit(None).cast("struct<earned: double, lower: double>")
    for price in ("_lo", "_top", "_hi"):
        best = F.greatest(best, F.struct(earned(F.col(price)).alias("earned"), (-F.col(price)).alias("lower")))
    fit = fit.withColumn("_best", best)
    return fit.select(
        "ad_unit",
        F.col("_mean").alias("current_cpm"),
        (-F.col("_best.lower")).alias("recommended_cpm"),
        earned(F.col("_mean")).alias("current_yield_inr"),
        F.col("_best.earned").alias("recommended_yield_inr"),
    )


def deal_value_review(prices: DataFrame, deals: DataFrame) -> DataFrame:
    """Per deal, its revenue, what its audience earns in the open auction, the fill rate at
    which both are equal, and whether its price meets the audience's floor.

    `prices` is the stored output of weekly_prices by cell, `deals` the usable deals. A
    deal without a device has the segment's traffic on every device as its audience.
    """
    segment, device = CELL
    cells = pricing_benchmarks(price_history(prices, CELL), CELL).withColumn("_any", F.lit(False))
    segments = pricing_benchmarks(price_history(prices, [segment]), [segment]).withColumns({device: F.lit(None).cast("string"), "_any": F.lit(True)})
    audience = cells.unionByName(segments)
    same = (
        (F.col("target_segment") == F.col(segment))
        & (F.col("target_device").isNull() == F.col("_any"))
        & F.col("target_device").eqNullSafe(F.col(device))
    )
    volume, price = F.col("committed_impressions"), F.col("agreed_cpm_inr")
    earns = F.col("hist_avg_sell_through") * F.col("hist_avg_cpm")
    return deals.join(audience, same, "left").select(
        "rfp_id",
        (volume * price / F.lit(1000.0)).alias("deal_revenue_inr"),
        (volume * earns / F.lit(1000.0)).alias("open_revenue_inr"),
        F.when(price != 0, F.try_divide(F.lit(100.0) * earns, price)).alias("breakeven_fill_pct"),
        at_or_above(price, F.col("pmp_floor_cpm")).alias("meets_floor"),
    )


def price_sketches(log: DataFrame, k: int = 1000) -> DataFrame:
    """One mergeable summary of valid prices per ad unit and week, with the number of lines.

    With k = 1000 a quantile's rank is off by about 0.3 % at most, however many
    summaries are merged.
    """
    return valid_traffic(log).groupBy("ad_unit", "week_start").agg(
        F.count("cpm_inr").alias("observations"), F.kll_sketch_agg_double("cpm_inr", k).alias("prices")
    )


def period_price_percentiles(sketches: DataFrame, period: str = "quarter") -> DataFrame:
    """Approximate price percentiles per ad unit and calendar period, and (with a null
    start) over all weeks, from stored weekly summaries alone."""
    start = F.trunc("week_start", period).alias(f"{period}_start")
    rows = sketches.select("ad_unit", start, "observations", "prices")
    merged = rows.groupingSets([["ad_unit", f"{period}_start"], ["ad_unit"]], "ad_unit", f"{period}_start").agg(
        F.sum("observations").alias("observations"),
        F.kll_merge_agg_double(F.when(F.col("observations") > 0, F.col("prices"))).alias("_all"),
    )

    def quantile(q: float) -> Column:
        return F.when(F.col("observations") > 0, F.kll_sketch_get_quantile_double("_all", F.lit(q)))

    return merged.select("ad_unit", f"{period}_start", "observations", *[quantile(q / 100).alias(f"p{q}") for q in (25, 50, 75, 90)])

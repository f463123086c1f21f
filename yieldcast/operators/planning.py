"""Capacity planning and deal pricing from supply forecasts.

The forecast horizon is a handful of weekly steps, so after the history is
aggregated every frame here has one row per (key, step) or per (deal, step).
Deals are spread over the calendar by generating each deal's steps with
`explode(sequence(1, horizon))`, never by joining deals with a calendar table.
The festival multipliers are filtered to the horizon's steps (unique by step)
before they are broadcast; one-row site-wide figures (campaign totals,
benchmarks) enter the fill scenarios as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions.rules import trimmed
from yieldcast.operators import forecast as fc
from yieldcast.operators.booking import OVERBOOKED, SAFE, TARGET, current_deals
from yieldcast.operators.reports import CELL, weekly_history

# Default smoothing weights for plans run with fixed weights.
DEFAULT_WEIGHTS = (0.3, 0.1, 0.2)
# Default first week of the forecast calendar.
DEFAULT_FIRST_WEEK = "2024-10-14"
# Share of forecast supply held back from sale.
DEFAULT_BUFFER = 0.15


def first_monday(first_week: str) -> Column:
    """The first Monday on or after `first_week`."""
    return F.next_day(F.date_sub(F.to_date(F.lit(first_week)), 1), "Mon")


def calendar_week(first_week: str, step: Column) -> Column:
    """The Monday of forecast step `step` (1-based)."""
    return F.date_add(first_monday(first_week), (step - 1) * 7)


def forecast_calendar(forecast: DataFrame, first_week: str = DEFAULT_FIRST_WEEK) -> DataFrame:
    """Labels step-keyed rows with their Monday: step 1 is the first Monday on
    or after `first_week`, each later step a week on."""
    return forecast.withColumn("week_start", calendar_week(first_week, F.col("step")))


def supply_forecast(
    log: DataFrame,
    keys: Sequence[str] = (),
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """raw_forecast per (keys, step) from Holt-Winters.

    `weights` fixes (alpha, beta, gamma); "grid" and "estimated" fit them per
    series instead (grid search, or least squares with a fitted start state).
    """
    return history_forecast(weekly_history(log, keys), keys, weights, horizon)


def history_forecast(
    history: DataFrame,
    keys: Sequence[str] = (),
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """supply_forecast from a weekly history that is already at hand."""
    series = fc.weekly_series(history, keys)
    if weights == "grid":
        state = fc.holt_winters_grid_fit(series, keys)
    elif weights == "estimated":
        state = fc.holt_winters_estimated_fit(series, keys)
    else:
        state = fc.holt_winters_smooth(series, keys, *weights)
    return fc.holt_winters_forecast(state, keys, horizon).select(
        *keys, "step", F.col("forecast").alias("raw_forecast")
    )


def event_uplift(forecast: DataFrame, multipliers: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    """Multiplies each step's raw_forecast by its festival multiplier (1.0 if none).

    `step` is unique in the multiplier table, so after keeping steps 1…horizon
    the broadcast side holds at most `horizon` rows.
    """
    mult = multipliers.filter(F.col("step").between(1, horizon)).select(
        F.col("step").cast("int").alias("step"), F.col("multiplier").cast("double").alias("multiplier")
    )
    joined = forecast.join(F.broadcast(mult), "step", "left")
    return joined.withColumn("multiplier", F.coalesce("multiplier", F.lit(1.0))).withColumn(
        "event_adjusted", F.col("raw_forecast") * F.col("multiplier")
    )


def committable_inventory(adjusted: DataFrame, buffer: float = DEFAULT_BUFFER) -> DataFrame:
    """Holds back a reserve: committable = event_adjusted × (1 − buffer)."""
    return adjusted.withColumn("committable", F.col("event_adjusted") * F.lit(1.0 - buffer))


def spread_commitments(
    deals: DataFrame, first_week: str = DEFAULT_FIRST_WEEK, horizon: int = fc.HORIZON, divisor: str = "horizon"
) -> DataFrame:
    """Per current deal and calendar week: whether it is active and its weekly volume.

    A deal is active in a week when that week's Thursday lies in [start_date,
    end_date]. It then gives committed_impressions / horizon (float division;
    a null volume counts 0), else 0. With divisor="active_weeks" the volume is
    divided by the deal's own number of active weeks instead, so it is placed
    in full.
    """
    cur = current_deals(deals).select("rfp_id", *TARGET, "start_date", "end_date", "committed_impressions")
    steps = cur.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("step", F.col("step").cast("int"))
    week = calendar_week(first_week, F.col("step"))
    thursday = F.date_add(week, 3)
    steps = steps.withColumn("week_start", week).withColumn(
        "active", F.coalesce(thursday.between(F.col("start_date"), F.col("end_date")), F.lit(False))
    )
    volume = F.coalesce(F.col("committed_impressions"), F.lit(0)).cast("double")
    if divisor == "active_weeks":
        n_active = F.count_if("active").over(Window.partitionBy("rfp_id"))
        share = F.try_divide(volume, n_active.cast("double"))
    else:
        share = volume / F.lit(float(horizon))
    steps = steps.withColumn("weekly_committed", F.when(F.col("active"), share).otherwise(F.lit(0.0)))
    return steps.select(
        "rfp_id", "week_start", "step", *TARGET, "active", "weekly_committed",
        F.when(F.col("active"), volume).otherwise(F.lit(0.0)).alias("_active_volume"),
        F.lit(divisor == "horizon").alias("_even_split"),
    )


def committed_total(horizon: int = fc.HORIZON) -> Column:
    """Σ weekly_committed of a group of spread rows, exact for the even split:
    the active deals' integer volumes are summed first and divided once, so
    the result does not depend on summation order."""
    exact = F.sum(F.col("_active_volume").cast("long")).cast("double") / F.lit(float(horizon))
    return F.when(F.min("_even_split"), exact).otherwise(F.sum("weekly_committed"))


def _plan_columns(df: DataFrame) -> DataFrame:
    exact_net = F.col("committable_exact") - F.col("committed_exact")
    risk = exact_net < 0
    return df.withColumns(
        {
            "committable_after_buffer": F.col("committable_exact").cast("long"),
            "total_committed": F.col("committed_exact").cast("long"),
            "net_available_impressions": exact_net.cast("long"),
            "overbooking_risk": risk,
            "status": F.when(risk, OVERBOOKED).otherwise(SAFE),
        }
    )


PLAN_COLUMNS = [
    "raw_forecast",
    "event_adjusted",
    "committable_after_buffer",
    "total_committed",
    "net_available_impressions",
    "overbooking_risk",
    "status",
    "committable_exact",
    "committed_exact",
]


def net_availability(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    first_week: str = DEFAULT_FIRST_WEEK,
    buffer: float = DEFAULT_BUFFER,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """Site-wide weekly plan: buffered, uplifted forecast against all current deals.

    Exact values are kept for summing; the displayed counts are truncated
    toward zero only at the end, so a net of −0.4 shows 0 yet is overbooked.
    """
    return availability_plan(weekly_history(log), deals, multipliers, weights, first_week, buffer, horizon)


def availability_plan(
    history: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    first_week: str = DEFAULT_FIRST_WEEK,
    buffer: float = DEFAULT_BUFFER,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """net_availability from a site-wide weekly history that is already at hand."""
    supply = committable_inventory(event_uplift(history_forecast(history, (), weights, horizon), multipliers, horizon), buffer)
    committed = spread_commitments(deals, first_week, horizon).groupBy("step").agg(
        committed_total(horizon).alias("committed_exact")
    )
    plan = supply.join(committed, "step", "left").select(
        calendar_week(first_week, F.col("step")).alias("week_start"),
        "step",
        "raw_forecast",
        "event_adjusted",
        F.col("committable").alias("committable_exact"),
        F.coalesce("committed_exact", F.lit(0.0)).alias("committed_exact"),
    )
    plan = _plan_columns(plan)
    out = plan.select(
        "week_start",
        "step",
        F.col("raw_forecast").cast("long").alias("raw_forecast"),
        F.col("event_adjusted").cast("long").alias("event_adjusted"),
        *PLAN_COLUMNS[2:],
    )
    return out.orderBy("week_start")


def cell_plan_exact(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    first_week: str = DEFAULT_FIRST_WEEK,
    buffer: float = DEFAULT_BUFFER,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """Per cell with a forecast and step: exact committable and committed volumes."""
    supply = committable_inventory(
        event_uplift(supply_forecast(log, CELL, weights, horizon), multipliers, horizon), buffer
    )
    committed = spread_commitments(deals, first_week, horizon).groupBy(*TARGET, "step").agg(
        committed_total(horizon).alias("_committed")
    )
    cond = [supply[c] == committed[t] for c, t in zip(CELL, TARGET)] + [supply["step"] == committed["step"]]
    joined = supply.join(committed, cond, "left")
    return joined.select(
        *[supply[c] for c in CELL],
        calendar_week(first_week, supply["step"]).alias("week_start"),
        supply["step"],
        "raw_forecast",
        "event_adjusted",
        F.col("committable").alias("committable_exact"),
        F.coalesce("_committed", F.lit(0.0)).alias("committed_exact"),
    )


def cell_net_availability(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    first_week: str = DEFAULT_FIRST_WEEK,
    buffer: float = DEFAULT_BUFFER,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """Targeted weekly plan: each cell's own forecast against the deals on that cell."""
    plan = _plan_columns(cell_plan_exact(log, deals, multipliers, weights, first_week, buffer, horizon))
    return plan.select(
        *CELL,
        "week_start",
        F.col("raw_forecast").cast("long").alias("raw_forecast"),
        F.col("event_adjusted").cast("long").alias("event_adjusted"),
        *PLAN_COLUMNS[2:],
    )


def campaign_summary(plan: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Horizon totals of a plan, each summed and then truncated, and the number
    of overbooked weeks.

    Weekly commitments are fractions of whole volumes. Their sum is rounded at
    the fourth decimal first, which undoes the binary rounding of the fractions; the
    net total is taken from that sum, so it does not depend on the order of weeks.
    """
    committed = F.round(F.sum("committed_exact"), 4)
    return plan.groupBy(*keys).agg(
        F.sum("committable_exact").cast("long").alias("committable_total"),
        committed.cast("long").alias("committed_total"),
        (F.sum("committable_exact") - committed).cast("long").alias("net_total"),
        F.count_if("overbooking_risk").alias("risk_weeks"),
    )


def deal_scenarios(summary: DataFrame, benchmarks: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Private-deal revenue at each fill rate against open-auction revenue.

    N = committable total, S and P = mean weekly sell-through and CPM, F = the
    P75 floor: open = N × S × P / 1000, pmp = N × fill × F / 1000, uplift =
    100 × (pmp − open) / open. The one-row inputs enter as scalar subqueries.
    """
    n = summary.select(F.col("committable_total").cast("double")).scalar()
    bench = benchmarks.select(F.struct("hist_avg_sell_through", "hist_avg_cpm", "pmp_floor_cpm")).scalar()
    # Each one-row input enters once, as a column, before it is used twice.
    inputs = scenarios.select("scenario", F.col("fill_rate").cast("double").alias("fill_rate"), n.alias("_n"), bench.alias("_b"))
    base = inputs.select(
        "scenario",
        "fill_rate",
        (F.col("_n") * F.col("_b.hist_avg_sell_through") * F.col("_b.hist_avg_cpm") / F.lit(1000.0)).alias("_open"),
        (F.col("_n") * F.col("fill_rate") * F.col("_b.pmp_floor_cpm") / F.lit(1000.0)).alias("_pmp"),
        F.col("_b.pmp_floor_cpm").alias("_floor"),
    )
    uplift = F.try_divide(F.lit(100.0) * (F.col("_pmp") - F.col("_open")), F.col("_open"))
    uplift = F.when(F.col("_open") != 0, uplift)
    return base.select(
        "scenario",
        "fill_rate",
        F.concat(F.round(F.col("fill_rate") * 100).cast("long").cast("string"), F.lit("%")).alias("fill_rate_label"),
        F.bround("_floor", 2).alias("pmp_cpm_floor_inr"),
        F.bround("_open", 0).alias("open_auction_revenue_inr"),
        F.bround("_pmp", 0).alias("pmp_revenue_inr"),
        F.bround(uplift, 1).alias("revenue_uplift_pct"),
    )


def deal_verdict(scenarios: DataFrame) -> DataFrame:
    """Revenue gain of the private deal per scenario and whether to recommend it."""
    return scenarios.select(
        "scenario",
        (F.col("pmp_revenue_inr") - F.col("open_auction_revenue_inr")).alias("uplift_inr"),
        F.coalesce(F.col("revenue_uplift_pct") > 0, F.lit(False)).alias("recommend_pmp"),
    )


def forecast_vs_commitments(plan: DataFrame) -> DataFrame:
    """Chart data: committable and committed per week in millions, with 'Oct 14' labels."""
    return plan.select(
        "week_start",
        F.date_format("week_start", "MMM dd").alias("week_label"),
        (F.col("committable_exact") / F.lit(1e6)).alias("committable_millions"),
        (F.col("committed_exact") / F.lit(1e6)).alias("committed_millions"),
    )


def deal_comparison(scenarios: DataFrame) -> DataFrame:
    """Chart data: short scenario name, revenues in lakhs, signed uplift label."""
    pct = F.col("revenue_uplift_pct")
    text = F.format_string("%.1f", F.abs(pct))
    sign = F.when(pct > 0, "+").when(pct < 0, "-").otherwise("")
    return scenarios.select(
        "scenario",
        trimmed(F.substring_index("scenario", "(", 1)).alias("short_name"),
        (F.col("open_auction_revenue_inr") / F.lit(1e5)).alias("open_lakhs"),
        (F.col("pmp_revenue_inr") / F.lit(1e5)).alias("pmp_lakhs"),
        F.when(pct.isNotNull(), F.concat(sign, text, F.lit("%"))).alias("uplift_label"),
    )


def deal_feasibility(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    first_week: str = DEFAULT_FIRST_WEEK,
    buffer: float = DEFAULT_BUFFER,
    horizon: int = fc.HORIZON,
) -> DataFrame:
    """Per current deal: whether its target cell's buffered forecast covers all
    deals on that cell in every week the deal is active.

    A target with no forecast cell (null, unknown or too short a history) has
    no committable supply, so its net is minus what its deals commit.
    """
    spread = spread_commitments(deals, first_week, horizon)
    by_target = spread.groupBy(*TARGET, "step").agg(committed_total(horizon).alias("_target_committed"))
    supply = cell_plan_exact(log, deals, multipliers, weights, first_week, buffer, horizon).select(
        *CELL, "step", "committable_exact"
    )
    cond = [by_target[t] == supply[c] for t, c in zip(TARGET, CELL)] + [by_target["step"] == supply["step"]]
    nets = by_target.join(supply, cond, "left").select(
        by_target["target_segment"].alias("_seg"),
        by_target["target_device"].alias("_dev"),
        by_target["step"].alias("_step"),
        (F.coalesce("committable_exact", F.lit(0.0)) - F.col("_target_committed")).alias("_net"),
    )
    cond2 = [
        F.col("target_segment").eqNullSafe(F.col("_seg")),
        F.col("target_device").eqNullSafe(F.col("_dev")),
        F.col("step") == F.col("_step"),
    ]
    per_week = spread.join(nets, cond2, "left")
    agg = per_week.groupBy("rfp_id", *TARGET).agg(
        F.count_if("active").cast("int").alias("active_weeks"),
        F.min(F.when(F.col("active"), F.col("_net"))).alias("min_net_available"),
    )
    return agg.withColumn(
        "feasible", (F.col("active_weeks") == 0) | F.coalesce(F.col("min_net_available") >= 0, F.lit(False))
    )

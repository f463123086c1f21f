"""Ready-to-run jobs over a data folder.

Each job takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`), reads the whole tables it needs and returns the
result as a DataFrame. Jobs that write (loads, merges, exports, streams and
report runs) write under a new folder inside the session's checkpoint root
(`spark.checkpoint.dir`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.operators import backtest as BT
from yieldcast.operators import booking as B
from yieldcast.operators import delivery as D
from yieldcast.operators import forecast as FC
from yieldcast.operators import history as H
from yieldcast.operators import planning as P
from yieldcast.operators import pricing as PR
from yieldcast.operators import reports as R
from yieldcast.operators import summary as S
from yieldcast.operators import traffic as T
from yieldcast.plans import presales, sql
from yieldcast.session import stored, work_dir
from yieldcast.sources import ingest, summary_table
from yieldcast.sources.tables import csv_sink, csv_source, read_table, table_path
from yieldcast.streaming import log_stream

CAMPAIGN_START = "2024-10-14"
CAMPAIGN_END = "2024-11-30"
# Report cutoff used by the restatement job and the merge jobs' default split.
LOG_CUTOFF = "2024-07-01 00:00:00"
DEAL_CUTOFF = "2024-06-01 00:00:00"
# Forecasts of weeks before this date set the measured reserve; later ones test it.
RESERVE_UNTIL = "2024-01-01"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_log")


def _deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rfp_commitments")


def _mult(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_multipliers")


def _scen(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fill_scenarios")


# Line-level views ------------------------------------------------------------


def flag_invalid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current log line: which invalid-traffic rules fire (CTR, velocity, unbillable) and the 0/1 flag."""
    return T.flag_invalid_traffic(_log(spark, data_dir))


def valid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current log lines that no invalid-traffic rule flags, with their stored columns."""
    return T.valid_traffic(_log(spark, data_dir))


def campaign_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current lines delivered in the campaign window (2024-10-14 to 2024-11-30, both included)."""
    return T.campaign_window(_log(spark, data_dir), CAMPAIGN_START, CAMPAIGN_END)


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed revenue (half-even, 2 dp) and sell-through beside each current line's reported values."""
    return T.delivery_metrics(_log(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 400 valid lines (seed 42) for the elasticity chart."""
    return T.sample_rows(_log(spark, data_dir), n=400, seed=42)


# Reports --------------------------------------------------------------------


def weekly_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly supply, sales, sell-through %, mean CPM and revenue of valid traffic."""
    return R.weekly_sell_through(_log(spark, data_dir))


def unit_weekly_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly sell-through report for every (week, ad unit)."""
    return R.unit_weekly_sell_through(_log(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, sales, sell-through, mean CPM and revenue per audience cell, highest CPM first."""
    return R.segment_performance(_log(spark, data_dir))


def ad_unit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, sell-through, mean CPM and revenue per ad unit, highest revenue first."""
    return R.ad_unit_performance(_log(spark, data_dir))


def cpm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, mean and highest CPM and line count per ad unit."""
    return R.cpm_distribution(_log(spark, data_dir))


def ivt_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, served impressions, revenue and mean CTR of flagged against unflagged traffic."""
    return R.ivt_impact(_log(spark, data_dir))


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row log summary: lines, flagged share, supply, revenue, mean valid row sell-through."""
    return R.log_summary(_log(spark, data_dir))


def ivt_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and flagged line counts and shares; both classes always present."""
    return R.ivt_share(_log(spark, data_dir))


def ivt_rate_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-traffic rate of each ad unit by line count."""
    return R.ivt_rate_by_unit(_log(spark, data_dir))


def ivt_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines by the combination of rules that fire, with served and revenue."""
    return R.ivt_rule_breakdown(_log(spark, data_dir))


def weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded weekly history of valid traffic, the input of forecasts and benchmarks."""
    return R.weekly_history(_log(spark, data_dir))


def cell_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded weekly history per audience cell, the input of per-cell forecasts."""
    return R.cell_weekly_history(_log(spark, data_dir))


def segment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, mean row sell-through and mean CPM per cell, for targeting checks."""
    return R.segment_analysis(_log(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cells with the highest mean CPM, ranked."""
    return R.top_segments(_log(spark, data_dir), k=10)


def cpm_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment × device matrix of mean CPM; empty cells stay null."""
    return R.cpm_pivot(_log(spark, data_dir))


def sell_through_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's sell-through % graded healthy, watch or low."""
    return R.sell_through_bands(_log(spark, data_dir))


def sell_through_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, peak and lowest weekly sell-through %."""
    return R.sell_through_kpis(_log(spark, data_dir))


def sell_through_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sell-through % beside the all-week mean and the 78% target."""
    return R.sell_through_trend(_log(spark, data_dir))


def pricing_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly CPM, mean weekly sell-through and the P75 weekly CPM (PMP floor)."""
    return R.site_pricing_benchmarks(_log(spark, data_dir))


def unit_pricing_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pricing benchmarks per ad unit."""
    return R.unit_pricing_benchmarks(_log(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of row sell-through % on CPM over all valid lines."""
    return R.price_elasticity(_log(spark, data_dir))


def unit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-elasticity line per ad unit."""
    return R.unit_price_elasticity(_log(spark, data_dir))


def elasticity_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elasticity line at 100 evenly spaced prices from the lowest to the highest CPM."""
    return R.elasticity_trend_line(_log(spark, data_dir))


def cpm_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentile CPM per ad unit."""
    return R.cpm_percentiles_approx(_log(spark, data_dir))


def velocity_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate velocity percentiles per device, to tune the velocity rule."""
    return R.velocity_percentiles_approx(_log(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery week: raw rows, repeats, corrections, late loads, rule breaks and nulls."""
    return R.log_quality_report(_log(spark, data_dir), lag_days=21)


def weekly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each week's valid served and revenue changed through lines loaded after 2024-07-01."""
    return R.weekly_restatement(_log(spark, data_dir), LOG_CUTOFF)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad units by rounded mean CPM (highest first), then rounded sell-through
    (lowest first), ties broken by ad unit."""
    perf = R.ad_unit_performance(_log(spark, data_dir))
    return R.sort_report(perf, [("avg_cpm_inr", "desc"), ("sell_through_pct", "asc")], ["ad_unit"])


# Deals and cells ------------------------------------------------------------


def overbooking_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's weekly supply in the campaign window against its deals' weekly share."""
    return B.overbooking_check(_log(spark, data_dir), _deals(spark, data_dir), CAMPAIGN_START, CAMPAIGN_END, weeks=6)


def rfp_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells marked with the deals that target them and tiered rfp / healthy / other."""
    return B.rfp_match(_log(spark, data_dir), _deals(spark, data_dir))


def segment_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's estimated revenue from supply, mean row sell-through and mean CPM."""
    return B.segment_revenue_estimate(_log(spark, data_dir))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for the audience-cell codes."""
    return B.display_labels(_log(spark, data_dir))


# Forecasting ----------------------------------------------------------------


def _cell_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.weekly_series(R.cell_weekly_history(_log(spark, data_dir)), R.CELL)


def holt_winters_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final Holt-Winters state and squared error per cell with the default weights."""
    return FC.holt_winters_smooth(_cell_series(spark, data_dir), R.CELL, *P.DEFAULT_WEIGHTS)


def holt_winters_grid_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, the grid weights with the least one-step squared error and their state."""
    return FC.holt_winters_grid_fit(_cell_series(spark, data_dir), R.CELL)


def holt_winters_estimated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, least-squares weights and start state and the resulting state."""
    return FC.holt_winters_estimated_fit(_cell_series(spark, data_dir), R.CELL)


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-week supply forecasts per cell with the default weights."""
    state = FC.holt_winters_smooth(_cell_series(spark, data_dir), R.CELL, *P.DEFAULT_WEIGHTS)
    return FC.holt_winters_forecast(state, R.CELL, FC.HORIZON)


def _grid_forecast(history: DataFrame, keys) -> DataFrame:
    """Grid-fitted six-week forecasts per key, dated from the table's last week."""
    dated = [*keys, "last_week"]  # one week for all series, carried along with their keys
    state = FC.holt_winters_grid_fit(FC.weekly_series(history, keys), dated)
    fcst = FC.holt_winters_forecast(state, dated, FC.HORIZON)
    return fcst.select(
        *keys,
        "step",
        F.date_add("last_week", F.col("step") * 7).alias("week_start"),
        "alpha",
        "beta",
        "gamma",
        "forecast",
    )


def cell_supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-fitted forecasts per cell, dated from the last week with valid rows."""
    return _grid_forecast(R.cell_weekly_history(_log(spark, data_dir)), R.CELL)


def unit_supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-fitted six-week supply forecasts per ad unit, for sizing unit-level deals."""
    return _grid_forecast(R.weekly_history(_log(spark, data_dir), ["ad_unit"]), ["ad_unit"])


def estimated_supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide six-week forecast from the least-squares fit beside the
    fixed-weight forecast, both from the same weekly series, to compare methods."""
    series = FC.weekly_series(R.weekly_history(_log(spark, data_dir)))
    fixed = FC.holt_winters_forecast(FC.holt_winters_smooth(series, [], *P.DEFAULT_WEIGHTS), [])
    fitted = FC.holt_winters_forecast(FC.holt_winters_estimated_fit(series, []), [])
    both = fitted.select("step", "alpha", "beta", "gamma", F.col("forecast").alias("estimated_forecast")).join(
        fixed.select("step", F.col("forecast").alias("fixed_forecast")), "step", "left"
    )
    return P.forecast_calendar(both, P.DEFAULT_FIRST_WEEK).select(
        "step", "week_start", "fixed_forecast", "estimated_forecast", "alpha", "beta", "gamma"
    )


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site-wide six-week forecast times each step's festival multiplier."""
    fcst = P.supply_forecast(_log(spark, data_dir), (), P.DEFAULT_WEIGHTS)
    return P.event_uplift(fcst, _mult(spark, data_dir)).select("step", "raw_forecast", "multiplier", "event_adjusted")


def committable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uplifted site-wide forecast less a 15% reserve."""
    fcst = P.supply_forecast(_log(spark, data_dir), (), P.DEFAULT_WEIGHTS)
    adjusted = P.event_uplift(fcst, _mult(spark, data_dir))
    return P.committable_inventory(adjusted, P.DEFAULT_BUFFER).select(
        "step", "raw_forecast", "event_adjusted", "committable"
    )


def spread_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current deal's weekly share over the six forecast weeks it is active in."""
    spread = P.spread_commitments(_deals(spark, data_dir), P.DEFAULT_FIRST_WEEK)
    return spread.drop("step", "_active_volume", "_even_split")


def _site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.net_availability(_log(spark, data_dir), _deals(spark, data_dir), _mult(spark, data_dir))


def net_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide weekly plan: buffered forecast against all current deals, with the risk flag."""
    return _site_plan(spark, data_dir)


def cell_net_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted weekly plan: each cell's buffered forecast against the deals on it."""
    return P.cell_net_availability(_log(spark, data_dir), _deals(spark, data_dir), _mult(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon totals of the site-wide plan and the number of overbooked weeks."""
    return P.campaign_summary(_site_plan(spark, data_dir))


def cell_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon totals of the targeted plan per audience cell, with its overbooked weeks."""
    plan = P.cell_net_availability(_log(spark, data_dir), _deals(spark, data_dir), _mult(spark, data_dir))
    return P.campaign_summary(plan, R.CELL)


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    # The forecast and the benchmarks share one weekly history, a row per week.
    history = stored(R.weekly_history(_log(spark, data_dir)), work_dir(spark, "deal-scenarios"), "weekly_history")
    plan = P.availability_plan(history, _deals(spark, data_dir), _mult(spark, data_dir))
    return P.deal_scenarios(P.campaign_summary(plan), R.pricing_benchmarks(history), _scen(spark, data_dir))


def deal_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private-deal against open-auction revenue at each fill scenario."""
    return _scenarios(spark, data_dir)


def deal_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue gain of the private deal per scenario and whether to recommend it."""
    return P.deal_verdict(_scenarios(spark, data_dir))


def forecast_vs_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: committable and committed impressions per week, in millions."""
    return P.forecast_vs_commitments(_site_plan(spark, data_dir))


def deal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: short scenario names, revenues in lakhs and signed uplift labels."""
    return P.deal_comparison(_scenarios(spark, data_dir))


def deal_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current deal: whether its cell's buffered forecast covers all deals on it."""
    return P.deal_feasibility(_log(spark, data_dir), _deals(spark, data_dir), _mult(spark, data_dir))


def _past_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.past_forecasts(_cell_series(spark, data_dir), R.CELL)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and bias of past six-week forecasts per cell, and how often the 15% buffer would have failed."""
    return BT.forecast_errors(_past_forecasts(spark, data_dir), R.CELL)


def measured_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's reserve from its forecast errors before 2024, tested beside the flat 15% on later weeks."""
    return BT.measured_reserve(_past_forecasts(spark, data_dir), R.CELL, RESERVE_UNTIL)


# Deals against past and coming supply -----------------------------------------


def _usable_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.usable_deals(_deals(spark, data_dir))


def deal_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal that has run: volume due, volume its audience could deliver beside other deals, revenue at risk."""
    supply = stored(D.weekly_cell_supply(_log(spark, data_dir)), work_dir(spark, "delivery-risk"), "weekly_supply")
    return D.deal_delivery_risk(supply, _usable_deals(spark, data_dir))


def segment_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly plan per segment: what device deals leave, and whether it covers deals on any device."""
    supply = D.committable_by_cell(_log(spark, data_dir), _mult(spark, data_dir))
    return D.segment_availability(supply, _usable_deals(spark, data_dir))


def forecast_deal_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's weekly volume beside the site-wide plan of the week, also written as CSV."""
    sheet = D.forecast_deal_sheet(_site_plan(spark, data_dir), _deals(spark, data_dir))
    path = work_dir(spark, "forecast-deal-sheet")
    csv_sink(sheet, path)
    return csv_source(spark, path, sheet.schema)


def deal_booking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books deals first come, first served; writes the decisions and what is left per segment and week."""
    out, deals = work_dir(spark, "deal-booking"), _usable_deals(spark, data_dir)
    supply = stored(D.committable_by_cell(_log(spark, data_dir), _mult(spark, data_dir)), out, "supply")
    decisions = stored(D.book_deals(supply, deals), out, "decisions")
    accepted = deals.join(decisions.filter("accepted").select("rfp_id"), "rfp_id", "left_semi")
    left = D.segment_availability(supply, accepted)
    stored(left.select("user_segment", "week_start", (F.col("committable") - F.col("device_need") - F.col("segment_need")).alias("supply_left")), out, "supply_left")
    return decisions


# Prices -----------------------------------------------------------------------


def floor_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each ad unit's past sales met a floor at its mean weekly CPM, or at its P75."""
    prices = stored(PR.weekly_prices(_log(spark, data_dir)), work_dir(spark, "floor-clearance"), "weekly_prices")
    return PR.floor_clearance(prices)


def deal_value_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's revenue against its audience's open-auction revenue, with the fill rate that makes them equal."""
    prices = stored(PR.weekly_prices(_log(spark, data_dir), R.CELL), work_dir(spark, "deal-value"), "weekly_prices")
    return PR.deal_value_review(prices, _usable_deals(spark, data_dir))


def price_response_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per device in bands of 5 INR and 5 sell-through points."""
    return PR.price_response_grid(_log(spark, data_dir))


def price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad unit, the price within its past range that earns most per available impression."""
    return PR.price_recommendation(_log(spark, data_dir))


def weekend_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday prices and sell-through, per ad unit and overall, with the gain of a 12% lower price."""
    return PR.weekend_pricing(read_table(spark, data_dir, "daily_delivery"))


def period_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly and overall price percentiles per ad unit, from stored weekly price summaries."""
    sketches = stored(PR.price_sketches(_log(spark, data_dir)), work_dir(spark, "price-summaries"), "weekly")
    return PR.period_price_percentiles(sketches)


# History ----------------------------------------------------------------------


def combined_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly history of valid traffic on both ad servers together."""
    lines = ingest.parse_export_lines(read_table(spark, data_dir, "log_export_lines"))
    # stored, as a filter on parsed fields would otherwise parse every line again for each of them
    parsed = stored(lines, work_dir(spark, "combined-history"), "parsed").filter("bad_reason IS NULL")
    return H.combined_weekly_history(_log(spark, data_dir), parsed)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report as it stood on the first of every month."""
    return H.report_history(_log(spark, data_dir))


# Pipelines ------------------------------------------------------------------


def presales_report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the four report sections and returns the headline figures."""
    return presales.run_presales_report(
        _log(spark, data_dir),
        _deals(spark, data_dir),
        _mult(spark, data_dir),
        _scen(spark, data_dir),
        work_dir(spark, "presales-report"),
    )


def presales_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the forecasting job with an estimated fit; returns its written plan."""
    tables = presales.run_forecast_job(
        _log(spark, data_dir),
        _deals(spark, data_dir),
        _mult(spark, data_dir),
        _scen(spark, data_dir),
        work_dir(spark, "forecast-run"),
    )
    return tables["forecast_plan"]


def chart_datasets_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the data of all six charts; returns each dataset's row count."""
    return presales.run_chart_datasets(
        _log(spark, data_dir),
        _deals(spark, data_dir),
        _mult(spark, data_dir),
        _scen(spark, data_dir),
        work_dir(spark, "chart-data"),
    )


def sql_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a campaign-supply SQL statement over the log and the deals."""
    return sql.sql_query(
        spark,
        sql.CELL_CAMPAIGN_SUPPLY_SQL,
        inventory_log=_log(spark, data_dir),
        rfp_commitments=_deals(spark, data_dir),
    )


# Loads, merges and exports ----------------------------------------------------


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the current, flagged log partitioned by week; rows breaking value rules are quarantined."""
    out = work_dir(spark, "log-ingest")
    result = ingest.ingest_log(_log(spark, data_dir), f"{out}/inventory_log", f"{out}/quarantine")
    result.write_counts(f"{out}/run_counts")
    return result.table


def log_export_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the raw CSV export lines into typed rows; bad lines are quarantined."""
    out = work_dir(spark, "export-parse")
    lines = read_table(spark, data_dir, "log_export_lines")
    result = ingest.load_export_lines(lines, f"{out}/parsed", f"{out}/quarantine")
    result.write_counts(f"{out}/run_counts")
    return result.table


def commitments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the current deals with normalised targets; unusable deals are quarantined."""
    out = work_dir(spark, "deal-ingest")
    result = ingest.ingest_commitments(_deals(spark, data_dir), f"{out}/rfp_commitments", f"{out}/quarantine")
    result.write_counts(f"{out}/run_counts")
    return result.table


def _merge_in_batches(spark, root, table, order, cutoff, merge):
    """Stores the rows before `cutoff`, then merges the rest in two batches
    (split at the median later time) and merges the last batch once more."""
    before = table.filter(F.col(order) < F.to_timestamp_ntz(F.lit(cutoff)))
    after = table.filter(F.col(order) >= F.to_timestamp_ntz(F.lit(cutoff)))
    mid = after.agg(F.percentile_approx(order, 0.5)).scalar()
    first = after.filter(F.col(order) < mid)
    second = after.filter(~(F.col(order) < mid) | mid.isNull())
    merge(spark, root, before)
    merge(spark, root, first)
    merge(spark, root, second)
    return merge(spark, root, second)


def log_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts later-loaded log rows batch by batch; each line keeps its latest version."""
    root = work_dir(spark, "log-merge")
    return _merge_in_batches(spark, root, _log(spark, data_dir), "loaded_at", LOG_CUTOFF, ingest.merge_log_batch)


def commitments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts later deal revisions batch by batch; each deal keeps its latest revision."""
    root = work_dir(spark, "deal-merge")
    return _merge_in_batches(spark, root, _deals(spark, data_dir), "updated_at", DEAL_CUTOFF, ingest.merge_deal_batch)


def report_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps a weekly summary current: a first load up to the report cutoff, then one per month.

    Every later load changes only the groups of its own lines. Reports add up this table
    instead of reading the log.
    """
    root = work_dir(spark, "weekly-summary")
    log = _log(spark, data_dir)
    cutoff = F.to_timestamp_ntz(F.lit(LOG_CUTOFF))
    summary_table.refresh_summary(spark, root, log.filter(F.col("loaded_at") < cutoff))
    later = log.filter(F.col("loaded_at") >= cutoff)
    months = later.select(F.trunc("loaded_at", "month").alias("month")).distinct().orderBy("month").collect()
    for (month,) in months:
        start = F.lit(month).cast("timestamp_ntz")
        end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
        summary_table.refresh_summary(spark, root, later.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)))
    return summary_table.read_summary(spark, root).select(
        *S.KEYS, "line_count", "avail", "served", F.col("revenue").cast("double").alias("revenue"),
        *[c for m in ("cpm", "rate", "ctr") for c in (F.col(f"{m}_sum").cast("double").alias(f"{m}_sum"), f"{m}_lines")],
    )


def result_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the weekly history as CSV and reads it back."""
    path = work_dir(spark, "weekly-history-csv")
    history = R.weekly_history(_log(spark, data_dir))
    csv_sink(history, path)
    return csv_source(spark, path, history.schema)


# Streams ----------------------------------------------------------------------


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the log into an append-only flagged table, each version exactly once."""
    out = work_dir(spark, "log-stream")
    return log_stream.stream_flagged_log(
        spark, table_path(data_dir, "inventory_log"), f"{out}/flagged_log", f"{out}/checkpoint"
    )


def stream_ivt_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming IVT per week and ad unit over current line versions."""
    out = work_dir(spark, "ivt-monitor")
    return log_stream.stream_ivt_monitor(spark, table_path(data_dir, "inventory_log"), out)


def stream_weekly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming weekly supply, sales and revenue of valid current lines."""
    out = work_dir(spark, "weekly-supply")
    return log_stream.stream_weekly_supply(spark, table_path(data_dir, "inventory_log"), out)


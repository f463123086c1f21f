"""End-to-end jobs: the pre-sales report, the forecasting run and chart data.

Each job writes small aggregates of the log first and builds the plan, benchmarks,
scenarios and sections from the stored tables. The report reads the log once, for its
weekly summary; the charts read it again only for the price sample and the price line,
which need single lines. No job keeps lines in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.operators import booking as B
from yieldcast.operators import planning as P
from yieldcast.operators import reports as R
from yieldcast.operators import summary as S
from yieldcast.operators import traffic as T
from yieldcast.sources.tables import table_sink

# Scenario whose uplift heads the report.
BASE_SCENARIO_PREFIX = "Base"


def deal_weeks(deals: DataFrame, first_week: str = P.DEFAULT_FIRST_WEEK) -> DataFrame:
    """Each deal's committed impressions per forecast week, in the weeks it is active."""
    return P.spread_commitments(deals, first_week).filter("active").select("rfp_id", "week_start", "target_segment", "target_device", "weekly_committed")


def report_headlines(report: dict[str, DataFrame]) -> DataFrame:
    """One row of headline figures drawn from the report's sections."""
    summary = report["forecast_summary"]
    kpis = report["sell_through_kpis"]
    bench = report["pricing_benchmarks"]
    base = report["deal_scenarios"].filter(F.col("scenario").startswith(BASE_SCENARIO_PREFIX))
    base_uplift = base.select(F.first("revenue_uplift_pct", ignorenulls=True)).scalar()
    return summary.select(
        "committable_total",
        "committed_total",
        "net_total",
        "risk_weeks",
        kpis.select("mean_pct").scalar().alias("mean_sell_through_pct"),
        bench.select("hist_avg_cpm").scalar().alias("hist_avg_cpm"),
        bench.select("pmp_floor_cpm").scalar().alias("pmp_floor_cpm"),
        base_uplift.alias("base_uplift_pct"),
        (F.col("risk_weeks") == 0).alias("all_safe"),
    )


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table under `out_dir/<name>`, replacing earlier output."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        table_sink(df, path)
        paths[name] = path
    return paths


def run_presales_report(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    scenarios: DataFrame,
    out_dir: str,
    weights: tuple[float, float, float] | str = P.DEFAULT_WEIGHTS,
    first_week: str = P.DEFAULT_FIRST_WEEK,
) -> DataFrame:
    """Write the four sections under `out_dir` and return the headline row,
    computed from the written tables.

    Sections are written in dependency order and later ones are built from
    the stored earlier ones (weekly summary → history → plan → totals → scenarios → verdicts;
    history → benchmarks; weekly summary → audience), so no section recomputes another.
    """
    spark = log.sparkSession
    out = out_dir.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        table_sink(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    totals = store("weekly_summary", S.weekly_summary(log))
    history = store("weekly_history", S.history(totals))
    plan = store("forecast_plan", P.availability_plan(history, deals, multipliers, weights, first_week))
    store("deal_weeks", deal_weeks(deals, first_week))
    weeks = R.weekly_pct(history)
    store("sell_through_weekly", history.join(R.graded_weeks(weeks), "week_start", "left"))
    kpis = store("sell_through_kpis", R.weekly_extremes(weeks))
    cells = S.segments(totals)
    match = B.matched_cells(cells, deals).select(
        F.col("user_segment").alias("_seg"), F.col("device_type").alias("_dev"), "rfp_match", "tier"
    )
    same_cell = F.col("user_segment").eqNullSafe(F.col("_seg")) & F.col("device_type").eqNullSafe(F.col("_dev"))
    store(
        "audience",
        B.estimated_revenue(cells).join(match, same_cell, "left")
        .drop("_seg", "_dev")
        .withColumns({"segment_label": B.label("user_segment"), "device_label": B.label("device_type")}),
    )
    summary = store("forecast_summary", P.campaign_summary(plan))
    bench = store("pricing_benchmarks", R.pricing_benchmarks(history))
    deal_rows = store("deal_scenarios", P.deal_scenarios(summary, bench, scenarios))
    store("deal_verdict", P.deal_verdict(deal_rows))
    report = {
        "forecast_summary": summary,
        "sell_through_kpis": kpis,
        "pricing_benchmarks": bench,
        "deal_scenarios": deal_rows,
    }
    return report_headlines(report)


def run_forecast_job(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    scenarios: DataFrame,
    out_dir: str,
    first_week: str = P.DEFAULT_FIRST_WEEK,
) -> dict[str, DataFrame]:
    """The forecasting job: weekly history, an estimated Holt-Winters fit,
    uplift, buffer, commitments, net availability, deal scenarios and segment
    analysis, written as five tables (history, plan, each deal's weeks, scenarios, segments)."""
    spark = log.sparkSession
    written = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        path = write_tables({name: df}, out_dir)[name]
        written[name] = spark.read.parquet(path)
        return written[name]

    table_sink(S.weekly_summary(log), f"{out_dir}/_summary")
    totals = spark.read.parquet(f"{out_dir}/_summary")
    history = store("weekly_history", S.history(totals))
    plan = store("forecast_plan", P.availability_plan(history, deals, multipliers, "estimated", first_week))
    store("deal_weeks", deal_weeks(deals, first_week))
    store("deal_scenarios", P.deal_scenarios(P.campaign_summary(plan), R.pricing_benchmarks(history), scenarios))
    store("segment_analysis", S.segments(totals))
    return written


def run_chart_datasets(
    log: DataFrame,
    deals: DataFrame,
    multipliers: DataFrame,
    scenarios: DataFrame,
    out_dir: str,
    weights: tuple[float, float, float] | str = P.DEFAULT_WEIGHTS,
    first_week: str = P.DEFAULT_FIRST_WEEK,
) -> DataFrame:
    """Write every chart dataset under `out_dir`; returns (dataset, rows) read back.

    The weekly summary, the plan and the price line are written first, and the charts
    are built from them, so each is computed once.
    """
    spark = log.sparkSession
    out = out_dir.rstrip("/")
    table_sink(S.weekly_summary(log), f"{out}/_summary")
    totals = spark.read.parquet(f"{out}/_summary")
    table_sink(S.history(totals), f"{out}/_history")
    history = spark.read.parquet(f"{out}/_history")
    table_sink(P.availability_plan(history, deals, multipliers, weights, first_week), f"{out}/_plan")
    plan = spark.read.parquet(f"{out}/_plan")
    table_sink(R.fitted_line(log), f"{out}/_line")
    line = spark.read.parquet(f"{out}/_line")
    scen = P.deal_scenarios(P.campaign_summary(plan), R.pricing_benchmarks(history), scenarios)
    by_unit = S.traffic_classes(totals, ["ad_unit"]).withColumnsRenamed({"valid": "valid_rows", "flagged": "flagged_rows"})
    tables = {
        "trend": R.weeks_and_target(R.weekly_pct(history)),
        "elasticity_sample": T.sample_rows(log).select("log_id", "device_type", "cpm_inr", "sell_through_rate"),
        "elasticity_fit": line.select("slope", "intercept", "r", "n"),
        "elasticity_line": R.line_points(line),
        "forecast_vs_commitments": P.forecast_vs_commitments(plan),
        "deal_comparison": P.deal_comparison(scen),
        "cpm_matrix": S.cpm_matrix(totals).withColumn("segment_label", B.label("user_segment")),
        "ivt_share": R.class_shares(S.traffic_classes(totals)),
        "ivt_rate_by_unit": R.with_ivt_rate(by_unit),
    }
    paths = write_tables(tables, out)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, path in paths.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result

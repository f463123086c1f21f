"""Deal spreading, plans and scenarios against plain-Python versions of the
same rules, plus monotonicity properties of the plan."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from yieldcast.operators import booking as B
from yieldcast.operators import planning as P
from yieldcast.operators import reports as R
from yieldcast.sources.tables import DEAL_SCHEMA, read_table


@pytest.fixture(scope="module")
def tables(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return {
        "dir": data_dir,
        "log": read_table(spark, data_dir, "inventory_log"),
        "deals": read_table(spark, data_dir, "rfp_commitments"),
        "mult": read_table(spark, data_dir, "event_multipliers"),
        "scen": read_table(spark, data_dir, "fill_scenarios"),
    }


def python_current_deals(data_dir):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/rfp_commitments.parquet')").fetchall()
    cols = [f.name for f in DEAL_SCHEMA.fields]
    latest = {}
    for r in rows:
        d = dict(zip(cols, r))
        if d["rfp_id"] not in latest or d["updated_at"] > latest[d["rfp_id"]]["updated_at"]:
            latest[d["rfp_id"]] = d
    return latest


def test_spread_matches_python(tables):
    got = {(r["rfp_id"], r["week_start"]): r for r in P.spread_commitments(tables["deals"], "2024-10-14").collect()}
    deals = python_current_deals(tables["dir"])
    assert len(got) == 6 * len(deals)
    for rfp, d in deals.items():
        for step in range(6):
            week = dt.date(2024, 10, 14) + dt.timedelta(days=7 * step)
            thursday = week + dt.timedelta(days=3)
            active = d["start_date"] <= thursday <= d["end_date"]
            r = got[(rfp, week)]
            assert r["active"] == active
            expected = (d["committed_impressions"] or 0) / 6 if active else 0.0
            assert r["weekly_committed"] == pytest.approx(expected)


def test_first_week_is_next_monday(spark):
    row = spark.range(1).select(P.first_monday("2024-10-15").alias("a"), P.first_monday("2024-10-14").alias("b")).first()
    assert row["a"] == dt.date(2024, 10, 21) and row["b"] == dt.date(2024, 10, 14)


def test_plan_truncates_last_and_flags_on_exact_values(tables):
    plan = P.net_availability(tables["log"], tables["deals"], tables["mult"]).collect()
    assert len(plan) == 6
    for r in plan:
        net = r["committable_exact"] - r["committed_exact"]
        assert r["overbooking_risk"] == (net < 0)
        assert r["net_available_impressions"] == int(net)
        assert r["committable_after_buffer"] == int(r["committable_exact"])
    summary = P.campaign_summary(P.net_availability(tables["log"], tables["deals"], tables["mult"])).first()
    assert summary["committable_total"] == int(sum(r["committable_exact"] for r in plan))
    assert summary["risk_weeks"] == sum(r["overbooking_risk"] for r in plan)


def test_larger_buffer_never_raises_net(tables):
    small = P.net_availability(tables["log"], tables["deals"], tables["mult"], buffer=0.10).collect()
    large = P.net_availability(tables["log"], tables["deals"], tables["mult"], buffer=0.30).collect()
    for a, b in zip(small, large):
        if a["event_adjusted"] >= 0:
            assert b["committable_exact"] - b["committed_exact"] <= a["committable_exact"] - a["committed_exact"]


def test_second_deal_never_changes_supply(spark, tables):
    # A made-up extra deal on an existing cell.
    extra = spark.createDataFrame(
        [("RFP-TEST-EXTRA", "Test", "news_enthusiast", "mobile", dt.date(2024, 10, 1), dt.date(2024, 12, 31),
          600000, 90.0, "PMP", dt.datetime(2024, 9, 1))],
        DEAL_SCHEMA,
    )
    base = P.cell_net_availability(tables["log"], tables["deals"], tables["mult"])
    more = P.cell_net_availability(tables["log"], tables["deals"].unionByName(extra), tables["mult"])
    key = ["user_segment", "device_type", "week_start"]
    a = {tuple(r[k] for k in key): r for r in base.collect()}
    b = {tuple(r[k] for k in key): r for r in more.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["committable_exact"] == b[k]["committable_exact"]
        if k[:2] == ("news_enthusiast", "mobile"):
            assert b[k]["committed_exact"] == pytest.approx(a[k]["committed_exact"] + 100000.0)


def test_scenarios_follow_formula(tables):
    log = tables["log"]
    summary = P.campaign_summary(P.net_availability(log, tables["deals"], tables["mult"]))
    bench = R.site_pricing_benchmarks(log)
    rows = P.deal_scenarios(summary, bench, tables["scen"]).collect()
    n = summary.first()["committable_total"]
    b = bench.first()
    for r in rows:
        open_rev = n * b["hist_avg_sell_through"] * b["hist_avg_cpm"] / 1000
        pmp = n * r["fill_rate"] * b["pmp_floor_cpm"] / 1000
        assert r["open_auction_revenue_inr"] == round(open_rev)
        assert r["pmp_revenue_inr"] == round(pmp)
        assert r["revenue_uplift_pct"] == pytest.approx(round(100 * (pmp - open_rev) / open_rev, 1))
        assert r["fill_rate_label"] == f"{round(100 * r['fill_rate'])}%"
    labels = {r["scenario"]: r for r in P.deal_comparison(P.deal_scenarios(summary, bench, tables["scen"])).collect()}
    for r in rows:
        lab = labels[r["scenario"]]["uplift_label"]
        pct = r["revenue_uplift_pct"]
        assert lab == (f"+{pct:.1f}%" if pct > 0 else f"{pct:.1f}%" if pct < 0 else "0.0%")


def test_uplift_label_signs(spark):
    df = spark.createDataFrame(
        [("Base (80% fill)", 1.0, 2.0, 12.5), ("\tTab\n(x)", 1.0, 1.0, 1.0), ("Low", 1.0, 1.0, -7.4), ("Flat (x)", 1.0, 1.0, 0.0), ("None", 0.0, 0.0, None)],
        "scenario string, open_auction_revenue_inr double, pmp_revenue_inr double, revenue_uplift_pct double",
    )
    got = {r["scenario"]: (r["short_name"], r["uplift_label"]) for r in P.deal_comparison(df).collect()}
    assert got == {
        "Base (80% fill)": ("Base", "+12.5%"),
        "\tTab\n(x)": ("Tab", "+1.0%"),
        "Low": ("Low", "-7.4%"),
        "Flat (x)": ("Flat", "0.0%"),
        "None": ("None", None),
    }


def test_feasibility_uses_all_deals_on_the_cell(tables):
    rows = P.deal_feasibility(tables["log"], tables["deals"], tables["mult"]).collect()
    deals = python_current_deals(tables["dir"])
    assert {r["rfp_id"] for r in rows} == set(deals)
    plan = P.cell_net_availability(tables["log"], tables["deals"], tables["mult"]).select("user_segment", "device_type", "week_start", F.col("net_available_impressions").alias("net_available")).collect()
    net = {(r["user_segment"], r["device_type"], r["week_start"]): r["net_available"] for r in plan}
    weeks = sorted({w for *_, w in net})
    for r in rows:
        d = deals[r["rfp_id"]]
        active = [w for w in weeks if d["start_date"] <= w + dt.timedelta(days=3) <= d["end_date"]]
        left = [net.get((d["target_segment"], d["target_device"], w)) for w in active]
        assert r["active_weeks"] == len(active)
        if d["target_segment"] and d["target_device"] and all(n is not None and abs(n) > 1 for n in left):
            assert r["feasible"] == all(n >= 0 for n in left)


def test_commitments_are_summed_before_they_are_truncated(spark):
    volumes = [9825000, 8600000, 4900000, 6625000, 7625000, 6375000]
    plan = spark.createDataFrame([(1e7, v / 6, False) for v in volumes], "committable_exact double, committed_exact double, overbooking_risk boolean")
    assert P.campaign_summary(plan).first()["committed_total"] == sum(volumes) // 6


def test_revenue_estimate_is_truncated_exactly(spark, monkeypatch):
    cell = spark.createDataFrame([("a", "mobile", 52500000, 71.6, 112.4)], "user_segment string, device_type string, total_avail long, avg_str_pct double, avg_cpm double")
    monkeypatch.setattr(B, "segment_analysis", lambda log: cell)
    assert B.segment_revenue_estimate(cell).first()["estimated_revenue_inr"] == 525000 * 716 * 1124 // 100000


def test_labels(spark):
    df = spark.createDataFrame([("news_enthusiast", "mobile"), ("urban_male_25_44", None)], "user_segment string, device_type string")
    got = df.select(B.label("user_segment").alias("s"), B.label("device_type").alias("d")).collect()
    assert [(r["s"], r["d"]) for r in got] == [("News Enthusiast", "Mobile"), ("Urban Male 25 44", None)]


def test_cell_summary_totals_the_cell_plan(spark, tables):
    from yieldcast import jobs

    summary = {(r["user_segment"], r["device_type"]): r for r in jobs.cell_campaign_summary(spark, tables["dir"]).collect()}
    plan = P.cell_net_availability(tables["log"], tables["deals"], tables["mult"]).collect()
    totals = {}
    for r in plan:
        t = totals.setdefault((r["user_segment"], r["device_type"]), [0.0, 0.0, 0])
        t[0] += r["committable_exact"]
        t[1] += r["committed_exact"]
        t[2] += r["overbooking_risk"]
    assert summary.keys() == totals.keys()
    for k, (c, d, risk) in totals.items():
        assert summary[k]["committable_total"] == int(c)
        assert summary[k]["committed_total"] == int(d)
        assert summary[k]["risk_weeks"] == risk


def test_unit_forecast_dates_and_weights(spark, tables):
    from yieldcast import jobs

    rows = jobs.unit_supply_forecast(spark, tables["dir"]).collect()
    last = R.weekly_history(tables["log"]).agg(F.max("week_start")).first()[0]
    assert rows
    for r in rows:
        assert r["week_start"] == last + dt.timedelta(days=7 * r["step"])
        assert round(r["alpha"] * 10) == r["alpha"] * 10 and r["beta"] <= r["alpha"] and r["gamma"] <= 1 - r["alpha"] + 1e-9


def test_forecast_run_and_chart_data(spark, tables):
    import tempfile

    from yieldcast.plans import presales

    out = tempfile.mkdtemp(prefix="run-test-")
    written = presales.run_forecast_job(tables["log"], tables["deals"], tables["mult"], tables["scen"], f"{out}/run")
    assert set(written) == {"weekly_history", "forecast_plan", "deal_weeks", "deal_scenarios", "segment_analysis"}
    assert written["forecast_plan"].count() == 6 and written["deal_scenarios"].count() == 3
    counts = {r["dataset"]: r["rows"] for r in presales.run_chart_datasets(
        tables["log"], tables["deals"], tables["mult"], tables["scen"], f"{out}/charts").collect()}
    assert counts["elasticity_line"] == 100 and counts["ivt_share"] == 2 and counts["forecast_vs_commitments"] == 6
    assert counts["elasticity_sample"] == 400 and counts["deal_comparison"] == 3
    assert all(v > 0 for v in counts.values())


def test_report_headlines_come_from_sections(spark, tables):
    import tempfile

    from yieldcast.plans import presales

    out = tempfile.mkdtemp(prefix="run-test-")
    head = presales.run_presales_report(tables["log"], tables["deals"], tables["mult"], tables["scen"], out).first()
    summary = P.campaign_summary(P.net_availability(tables["log"], tables["deals"], tables["mult"])).first()
    assert head["committable_total"] == summary["committable_total"] and head["risk_weeks"] == summary["risk_weeks"]
    assert head["all_safe"] == (summary["risk_weeks"] == 0)
    assert head["mean_sell_through_pct"] == pytest.approx(R.sell_through_kpis(tables["log"]).first()["mean_pct"])
    base = [r for r in spark.read.parquet(f"{out}/deal_scenarios").collect() if r["scenario"].startswith("Base")]
    assert head["base_uplift_pct"] == base[0]["revenue_uplift_pct"]


def test_forecast_calendar_labels_steps(spark):
    steps = spark.createDataFrame([(1,), (2,), (6,)], "step int")
    got = {r["step"]: r["week_start"] for r in P.forecast_calendar(steps, "2024-10-16").collect()}
    assert got == {1: dt.date(2024, 10, 21), 2: dt.date(2024, 10, 28), 6: dt.date(2024, 11, 25)}

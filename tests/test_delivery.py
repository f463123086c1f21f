"""Deals against supply: plain-Python versions over the odd tables, and competing deals made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import plain
from yieldcast import jobs
from yieldcast.operators import delivery as D
from yieldcast.sources.tables import DEAL_SCHEMA

close = pytest.approx
WEEK = dt.timedelta(days=7)
MONDAY = dt.date(2024, 10, 14)


def deal_weeks(start, end):
    """The Mondays whose Thursday lies in the flight."""
    monday = start - dt.timedelta(days=start.weekday())
    weeks = []
    while monday + dt.timedelta(days=3) <= end:
        if monday + dt.timedelta(days=3) >= start:
            weeks.append(monday)
        monday += WEEK
    return weeks


def delivered(supply, deals):
    """rfp_id -> (weeks run, due, deliverable); supply by (week, segment, device)."""
    first, last = min(k[0] for k in supply), max(k[0] for k in supply)
    demand, shares = defaultdict(float), {}
    for d in deals:
        weeks = deal_weeks(d["start_date"], d["end_date"])
        shares[d["rfp_id"]] = (weeks, d["committed_impressions"] / len(weeks) if weeks else 0)
        for w in weeks:
            demand[w, d["target_segment"], d["target_device"]] += shares[d["rfp_id"]][1]
    out = {}
    for d in deals:
        weeks, volume = shares[d["rfp_id"]]
        run = [(w, d["target_segment"], d["target_device"]) for w in weeks if first <= w <= last]
        if run:
            there = [0 if None in k else supply.get(k, 0) for k in run]
            due, can = volume * len(run), sum(volume * min(1, s / demand[k]) for s, k in zip(there, run))
            out[d["rfp_id"]] = (len(run), math.floor(round(due, 6) + 0.5), math.floor(round(can, 6) + 0.5))
    return out


def test_delivery_risk(spark, sf001, odd):
    for data in (sf001, odd):
        supply = defaultdict(int)
        for r in plain.valid_rows(data):
            supply[r["week_start"], r["user_segment"], r["device_type"]] += r["impressions_available"]
        deals = plain.usable_deals(data)
        want, price = delivered(supply, deals), {d["rfp_id"]: d["agreed_cpm_inr"] for d in deals}
        got = {r.rfp_id: r for r in jobs.deal_delivery_risk(spark, data).collect()}
        assert {k: (r.weeks_run, r.due, r.deliverable) for k, r in got.items()} == want
        for k, r in got.items():
            assert r.shortfall == r.due - r.deliverable
            assert r.revenue_at_risk_inr == close(r.shortfall / 1000 * price[k])


def made_up_deals(n, seed):
    """Overlapping deals made up for the test; some take any device, some never run."""
    r, deals = random.Random(seed), []
    for i in range(n):
        start = MONDAY + dt.timedelta(days=r.randint(-20, 45))
        deals.append({
            "rfp_id": f"R{i:04}", "advertiser": "a", "target_segment": r.choice("stu"), "target_device": r.choice(["m", "d", "x", None]), "start_date": start,
            "end_date": start + dt.timedelta(days=r.randint(0, 40)), "committed_impressions": r.randint(1, 4000), "agreed_cpm_inr": 9.0, "deal_type": "PG",
            "updated_at": dt.datetime(2024, 9, r.randint(1, 28)),
        })
    return deals


def as_table(spark, deals):
    return spark.createDataFrame([tuple(d[f.name] for f in DEAL_SCHEMA.fields) for d in deals], DEAL_SCHEMA).repartition(5)


def test_competing_deals_share_in_proportion(spark):
    deals = made_up_deals(200, 1)
    supply = {(MONDAY + k * WEEK, s, d): 900.0 * (k + 1) for k in range(5) for s in ("s", "t", None) for d in ("m", "d", None)}
    table = spark.createDataFrame([(*k, v) for k, v in supply.items()], "week_start date, user_segment string, device_type string, supply double")
    got = {r.rfp_id: (r.weeks_run, r.due, r.deliverable) for r in D.deal_delivery_risk(table, as_table(spark, deals)).collect()}
    assert got == delivered(supply, deals)
    assert D.deal_delivery_risk(table.limit(0), as_table(spark, deals)).collect() == []


SUPPLY = {(s, d, k): 100.0 * (7 - k) * (3 if d == "m" else 2) for s in ("s", "t", None) for d in ("m", "d", None) for k in range(1, 7)}


def coming_supply(spark):
    return spark.createDataFrame([(*k, v) for k, v in SUPPLY.items()], "user_segment string, device_type string, step int, supply double")


def steps(deal):
    return [k for k in range(1, 7) if deal["start_date"] <= MONDAY + (k - 1) * WEEK + dt.timedelta(days=3) <= deal["end_date"]]


def test_segment_plan(spark):
    deals = made_up_deals(60, 2)
    need = defaultdict(float)
    for d in deals:
        for k in steps(d):
            need[d["target_segment"], d["target_device"], k] += d["committed_impressions"] / 6
    got = {(r.user_segment, r.week_start): r for r in D.segment_availability(coming_supply(spark), as_table(spark, deals)).collect()}
    assert got.keys() == {(s, MONDAY + k * WEEK) for s in ("s", "t", "u", None) for k in range(6)}
    for (s, week), r in got.items():
        k = (week - MONDAY).days // 7 + 1
        cells = [(SUPPLY.get((s, d, k), 0), need[s, d, k] if d else 0) for d in ("m", "d", "x", None)]
        left = sum(max(0, a - n) for a, n in cells)
        wanted = (sum(a for a, _ in cells), sum(n for _, n in cells), sum(max(0, n - a) for a, n in cells), left, need[s, None, k], max(0, need[s, None, k] - left))
        assert tuple(r)[2:] == close(wanted, abs=1e-6)


def test_first_come_first_served(spark):
    deals = [d | {"committed_impressions": d["committed_impressions"] // 6} for d in made_up_deals(300, 3)]
    booked, want = defaultdict(int), {}
    for d in sorted(deals, key=lambda d: (d["updated_at"], d["rfp_id"])):
        s, device, volume = d["target_segment"], d["target_device"], d["committed_impressions"]
        fits = True
        for k in steps(d):
            all_devices = sum(SUPPLY.get((s, x, k), 0) for x in ("m", "d", None))
            fits &= booked[s, k] + volume <= 6 * all_devices
            fits &= device is None or booked[s, device, k] + volume <= 6 * SUPPLY.get((s, device, k), 0)
        if steps(d):
            want[d["rfp_id"]] = (s, device, len(steps(d)), fits)
        for k in steps(d) if fits else []:
            booked[s, k] += volume
            booked[s, device, k] += volume
    got = {r.rfp_id: (r.target_segment, r.target_device, r.active_weeks, r.accepted) for r in D.book_deals(coming_supply(spark), as_table(spark, deals)).collect()}
    assert got == want and 20 < sum(w[3] for w in want.values()) < len(want) - 20


def test_booking_never_oversells(spark, odd):
    decisions = jobs.deal_booking_run(spark, odd)
    assert decisions.columns == ["rfp_id", "target_segment", "target_device", "active_weeks", "weekly_volume", "accepted"]
    accepted = {r.rfp_id for r in decisions.filter("accepted").collect()}
    deals = [d for d in plain.usable_deals(odd) if d["rfp_id"] in accepted]
    cells = {(r.user_segment, r.device_type, r.week_start): max(0, r.committable_exact) for r in jobs.cell_net_availability(spark, odd).collect()}
    for k in range(6):
        for s, device in {(d["target_segment"], d["target_device"]) for d in deals}:
            need = sum(d["committed_impressions"] / 6 for d in deals if (d["target_segment"], d["target_device"]) == (s, device) and k + 1 in steps(d))
            week = MONDAY + k * WEEK
            there = cells.get((s, device, week), 0) if device else sum(v for (x, _, w), v in cells.items() if (x, w) == (s, week))
            assert need <= there + 1e-6


def test_deal_sheet(spark, odd):
    plan = {r.week_start: r for r in jobs.net_availability(spark, odd).collect()}
    spread = {(r.week_start, r.rfp_id): r.weekly_committed for r in jobs.spread_commitments(spark, odd).collect()}
    got = {(r.week_start, r.rfp_id): r for r in jobs.forecast_deal_sheet(spark, odd).collect()}
    assert got.keys() == spread.keys()
    for key, r in got.items():
        assert r.deal_committed == int(spread[key])
        assert all(r[c] == plan[key[0]][c] for c in r.asDict() if c not in ("rfp_id", "deal_committed"))

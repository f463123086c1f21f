"""Deals against supply: what past weeks could deliver, what coming weeks can still take.

Deals are always summed or spread before they meet supply, which has one row per
audience cell and week.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.operators import forecast as fc
from yieldcast.operators.booking import TARGET
from yieldcast.operators.planning import (
    DEFAULT_BUFFER,
    DEFAULT_FIRST_WEEK,
    DEFAULT_WEIGHTS,
    calendar_week,
    committable_inventory,
    event_uplift,
    spread_commitments,
    supply_forecast,
)
from yieldcast.operators.reports import CELL
from yieldcast.operators.traffic import valid_traffic
from yieldcast.session import ship_package


def whole(value: Column) -> Column:
    """A count rounded half up; the binary rounding of its fractions is undone first."""
    return F.floor(F.round(value, 6) + F.lit(0.5)).cast("long")


def weekly_cell_supply(log: DataFrame) -> DataFrame:
    """Valid supply per audience cell and week."""
    return valid_traffic(log).groupBy("week_start", *CELL).agg(F.sum("impressions_available").cast("double").alias("supply"))


def deal_delivery_risk(supply: DataFrame, deals: DataFrame) -> DataFrame:
    """Per deal that has run, its volume due so far, what its audience's supply could
    deliver beside competing deals, and the revenue at risk.

    `supply` is the stored output of weekly_cell_supply, `deals` the usable deals. A deal
    is spread evenly over the weeks whose Thursday is in its flight. Deals on one
    target share a week's supply in proportion to their volumes.
    """
    range_run = supply.agg(F.struct(F.min("week_start").alias("first"), F.max("week_start").alias("last"))).scalar()
    first = F.next_day(F.date_sub("start_date", 1), "Thu")
    last = F.date_sub(F.next_day("end_date", "Thu"), 7)
    spread = deals.select("rfp_id", *TARGET, "committed_impressions", "agreed_cpm_inr", first.alias("_first"), last.alias("_last"), range_run.alias("_run"))
    spread = spread.withColumn("_weeks", F.date_diff("_last", "_first") / 7 + 1).filter("_weeks >= 1").withColumns(
        {"_from": F.greatest(F.date_sub("_first", 3), F.col("_run.first")), "_to": F.least(F.date_sub("_last", 3), F.col("_run.last"))}
    )
    spread = spread.filter(F.col("_run.first").isNotNull() & (F.col("_from") <= F.col("_to"))).select(
        "rfp_id", *TARGET, "agreed_cpm_inr", (F.col("committed_impressions") / F.col("_weeks")).alias("volume"),
        F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )
    demand = spread.groupBy(*[F.col(t).alias(f"_{t}") for t in TARGET], F.col("week").alias("_week")).agg(F.sum("volume").alias("_demand"))
    cells = [F.col(f"_{t}") == F.col(c) for t, c in zip(TARGET, CELL)] + [F.col("_week") == F.col("week_start")]
    covered = demand.join(supply, cells, "left").select(
        "_week", *[f"_{t}" for t in TARGET], F.least(F.lit(1.0), F.coalesce("supply", F.lit(0.0)) / F.col("_demand")).alias("_covered")
    )
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TARGET] + [F.col("week") == F.col("_week")]
    out = spread.join(covered, same).groupBy("rfp_id", "agreed_cpm_inr").agg(
        F.count(F.lit(1)).alias("weeks_run"),
        whole(F.sum("volume")).alias("due"),
        whole(F.sum(F.col("volume") * F.col("_covered"))).alias("deliverable"),
    )
    shortfall = F.col("due") - F.col("deliverable")
    return out.select(
        "rfp_id", "weeks_run", "due", "deliverable", shortfall.alias("shortfall"),
        (shortfall / F.lit(1000.0) * F.col("agreed_cpm_inr")).alias("revenue_at_risk_inr"),
    )


def committable_by_cell(
    log: DataFrame, multipliers: DataFrame, weights: tuple[float, float, float] | str = DEFAULT_WEIGHTS,
    buffer: float = DEFAULT_BUFFER, horizon: int = fc.HORIZON,
) -> DataFrame:
    """Each cell's committable forecast supply per step, never below zero."""
    made = committable_inventory(event_uplift(supply_forecast(log, CELL, weights, horizon), multipliers, horizon), buffer)
    return made.select(*CELL, "step", F.greatest("committable", F.lit(0.0)).alias("supply"))


def segment_availability(supply: DataFrame, deals: DataFrame, first_week: str = DEFAULT_FIRST_WEEK, horizon: int = fc.HORIZON) -> DataFrame:
    """Weekly plan per segment: what deals on single devices leave of the supply, and
    whether it covers deals that take any device.

    `supply` is the output of committable_by_cell, `deals` the usable deals. Supply and
    needs are stacked and summed per cell, so cells without deals and targets without
    supply need no join.
    """
    segment, device = CELL
    nothing = F.lit(0.0)
    needs = spread_commitments(deals, first_week, horizon).select(
        F.col(TARGET[0]).alias(segment), F.col(TARGET[1]).alias(device), "step", nothing.alias("supply"),
        F.col("_active_volume").alias("need"), F.col(TARGET[1]).isNull().alias("any_device"),
    )
    stacked = supply.select(*CELL, "step", "supply", nothing.alias("need"), F.lit(False).alias("any_device")).unionByName(needs)
    cells = stacked.groupBy(*CELL, "any_device", "step").agg(
        F.sum("supply").alias("supply"), (F.sum(F.col("need").cast("long")) / F.lit(float(horizon))).alias("need")
    )
    over = F.col("supply") - F.col("need")
    one = ~F.col("any_device")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), nothing)

    out = cells.groupBy(segment, "step").agg(
        total(F.col("supply")).alias("committable"),
        total(F.when(one, F.col("need"))).alias("device_need"),
        total(F.when(one, F.greatest(-over, nothing))).alias("device_short"),
        total(F.when(one, F.greatest(over, nothing))).alias("left_over"),
        total(F.when(~one, F.col("need"))).alias("segment_need"),
    )
    return out.select(
        segment, calendar_week(first_week, F.col("step")).alias("week_start"), "committable", "device_need", "device_short", "left_over",
        "segment_need", F.greatest(F.col("segment_need") - F.col("left_over"), nothing).alias("segment_short"),
    )


def forecast_deal_sheet(plan: DataFrame, deals: DataFrame, first_week: str = DEFAULT_FIRST_WEEK, horizon: int = fc.HORIZON) -> DataFrame:
    """Each deal's volume per forecast week beside that week's row of the site-wide plan."""
    spread = spread_commitments(deals, first_week, horizon).select("week_start", "rfp_id", F.col("weekly_committed").cast("long").alias("deal_committed"))
    shown = ["raw_forecast", "event_adjusted", "committable_after_buffer", "total_committed", "net_available_impressions", "overbooking_risk", "status"]
    return spread.join(plan.select("week_start", *shown), "week_start")


def book_deals(supply: DataFrame, deals: DataFrame, first_week: str = DEFAULT_FIRST_WEEK, horizon: int = fc.HORIZON) -> DataFrame:
    """Accept deals in the order of their requests while their audience's supply lasts.

    A deal on one device must fit that cell, and every deal must fit its segment, in
    each week it is active, beside all deals accepted before it. `supply` is the
    output of committable_by_cell, `deals` the usable deals; deals without an active
    week are left out.

    Deals of different segments never compete, so segments are booked side by side. A
    segment's supply rows come before its deals in one sorted stream; only the volumes
    booked so far are held, however many deals there are.
    """
    ship_package(deals.sparkSession)
    segment, device = CELL
    active = F.lit(0)
    for step in range(horizon):
        thursday = F.date_add(calendar_week(first_week, F.lit(step + 1)), 3)
        active = active + F.when(thursday.between(F.col("start_date"), F.col("end_date")), 1 << step).otherwise(0)
    asked = deals.select(
        F.col(TARGET[0]).alias(segment), F.col(TARGET[1]).alias(device), active.cast("int").alias("weeks"),
        F.col("committed_impressions").cast("double").alias("amount"), "updated_at", "rfp_id",
    ).filter("weeks > 0")
    there = supply.select(
        *CELL, F.expr("shiftleft(1, step - 1)").alias("weeks"), (F.col("supply") * horizon).alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("string").alias("rfp_id"),
    ).filter(F.col(segment).isNotNull())
    stream = there.unionByName(asked).repartition(segment).sortWithinPartitions(segment, "updated_at", "rfp_id")
    out = f"rfp_id string, {TARGET[0]} string, {TARGET[1]} string, active_weeks int, weekly_volume double, accepted boolean"
    return stream.drop("updated_at").mapInPandas(_booked(segment, device, horizon), out)


def _booked(segment: str, device: str, horizon: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, left = None, {}  # supply left in the segment at hand, by device (False: all of them) and week
        for frame in frames:
            rows = []
            for seg, dev, weeks, amount, rfp in frame[[segment, device, "weeks", "amount", "rfp_id"]].itertuples(index=False):
                if seg != now:
                    now, left = seg, {}
                steps = [k for k in range(horizon) if weeks >> k & 1]
                pools = [(p, k) for k in steps for p in ({False} if dev is None else {False, dev})]
                if rfp is None:
                    for p in {*pools, *((dev, k) for k in steps)}:
                        left[p] = left.get(p, 0.0) + amount
                    continue
                fits = all(amount <= left.get(p, 0.0) for p in pools)
                if fits:
                    for p in pools:
                        left[p] -= amount
                rows.append((rfp, seg, dev, len(steps), amount / horizon, fits))
            yield pd.DataFrame(rows, columns=["rfp_id", *TARGET, "active_weeks", "weekly_volume", "accepted"])

    return run

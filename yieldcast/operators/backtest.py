"""How well past supply forecasts would have done, and what reserve they call for.

The smoothing recursion is run once per series and weight candidate and keeps its
state after every week. A forecast made at a past week uses the state of that week,
and weights chosen by the errors up to that week, so later weeks never enter it.
All frames here have one row per series, week and step: their size follows the
calendar and the number of series, not the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.operators import forecast as fc
from yieldcast.operators.planning import DEFAULT_BUFFER, DEFAULT_WEIGHTS


def _origins(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row per candidate and origin: the state `st` after `origin` weeks, from the second season's end to the last week but one."""
    state = fc.fold_weeks(F.col("y"), F.col("alpha"), F.col("beta"), F.col("gamma"), keep=True)
    past = F.slice(state["past"], F.lit(2 * fc.PERIOD), F.col("n_weeks").cast("int") - 2 * fc.PERIOD)
    rows = candidates.select(*keys, "alpha", "beta", "gamma", F.posexplode(past).alias("_at", "st"))
    return rows.withColumn("origin", F.col("_at") + 2 * fc.PERIOD).drop("_at")


def past_forecasts(
    series: DataFrame, keys: Sequence[str], weights: tuple[float, float, float] = DEFAULT_WEIGHTS, horizon: int = fc.HORIZON, steps: int = 10
) -> DataFrame:
    """Every forecast that could have been made at a past week, beside what came.

    `series` is the output of weekly_series. Returns keys, method ("fixed" for the
    given weights, "fitted" for the grid weights with the least error up to the
    origin), origin (weeks known), step, week_start of the forecast week, forecast and
    actual. Series without a week after their second season give no rows.
    """
    series = fc.spread_series(series.filter(F.col("n_weeks") > 2 * fc.PERIOD), keys)
    given = dict(zip(("alpha", "beta", "gamma"), (F.lit(float(w)) for w in weights)))
    fixed = _origins(series.withColumns(given), keys).select(*keys, F.lit("fixed").alias("method"), "origin", "st")

    candidates = _origins(fc.weight_grid(series, steps), keys)
    at_origin = Window.partitionBy(*keys, "origin")
    least = F.min("st.sse").over(at_origin)
    near = candidates.withColumn("_min", least).filter(F.abs(F.col("st.sse") - F.col("_min")) <= F.lit(fc.SSE_TIE_TOLERANCE) * F.abs("_min"))
    rank = F.row_number().over(at_origin.orderBy("alpha", "beta", "gamma"))
    fitted = near.withColumn("_rank", rank).filter("_rank = 1").select(*keys, F.lit("fitted").alias("method"), "origin", "st")

    known = series.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "y", "n_weeks", "last_week")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    made = fixed.unionByName(fitted)
    made = made.join(known, same) if keys else made.crossJoin(F.broadcast(known))  # one series, one row
    last = F.least(F.lit(horizon), F.col("n_weeks") - F.col("origin")).cast("int")
    made = made.withColumn("step", F.explode(F.sequence(F.lit(1), last)))
    season = F.array(*[F.col(f"st.s{i}") for i in range(fc.PERIOD)])
    target = F.col("origin") + F.col("step")
    return made.select(
        *keys,
        "method",
        "origin",
        F.col("step").cast("int").alias("step"),
        F.date_sub("last_week", ((F.col("n_weeks") - target) * 7).cast("int")).alias("week_start"),
        (F.col("st.l") + F.col("step") * F.col("st.b") + F.get(season, (F.col("step") - 1) % fc.PERIOD)).alias("forecast"),
        F.get("y", target - 1).alias("actual"),
    )


def forecast_errors(past: DataFrame, keys: Sequence[str], buffer: float = DEFAULT_BUFFER) -> DataFrame:
    """Per series, method and step: number of forecasts, bias and absolute error in
    percent of what came, and how often selling all but the buffer would have oversold."""
    miss = F.col("forecast") - F.col("actual")
    came = F.sum("actual")

    def share(total):
        return F.when(came != 0, F.try_divide(F.lit(100.0) * total, came))

    return past.groupBy(*keys, "method", "step").agg(
        F.count(F.lit(1)).alias("forecasts"),
        share(F.sum(miss)).alias("bias_pct"),
        share(F.sum(F.abs(miss))).alias("error_pct"),
        F.count_if(F.lit(1.0 - buffer) * F.col("forecast") > F.col("actual")).alias("oversold"),
    )


def measured_reserve(past: DataFrame, keys: Sequence[str], until: str, one_in: int = 10, buffer: float = DEFAULT_BUFFER) -> DataFrame:
    """The reserve with which at most one in `one_in` forecasts of weeks before `until`
    would have oversold, and how it and the flat buffer do on all later weeks.

    Only forecasts above zero count. A series, method and step has at most one
    forecast per week, which bounds the collected errors by the calendar.
    """
    usable = past.filter(F.col("forecast") > 0)
    early = F.col("week_start") < F.to_date(F.lit(until))
    need = F.lit(1.0) - F.col("actual") / F.col("forecast")
    both = usable.groupBy(*keys, "method", "step").agg(
        F.sort_array(F.collect_list(F.when(early, need)), asc=False).alias("_needs"),
        F.collect_list(F.when(~early, F.struct("forecast", "actual"))).alias("_tests"),
    ).filter(F.size("_needs") > 0)
    reserve = F.greatest(F.get("_needs", F.floor(F.size("_needs") / one_in).cast("int")), F.lit(0.0))
    both = both.withColumn("reserve", reserve)

    def oversold(kept):
        return F.size(F.filter("_tests", lambda t: kept * t["forecast"] > t["actual"])).cast("long")

    return both.select(
        *keys,
        "method",
        "step",
        F.size("_needs").cast("long").alias("past_forecasts"),
        "reserve",
        F.size("_tests").cast("long").alias("test_forecasts"),
        oversold(F.lit(1.0) - F.col("reserve")).alias("oversold_measured"),
        oversold(F.lit(1.0 - buffer)).alias("oversold_flat"),
    )

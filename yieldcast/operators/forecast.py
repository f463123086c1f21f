"""Additive Holt-Winters forecasting for every series of a weekly table at once.

Model (additive trend, additive season of period m, Winters 1960):

    error   e[t] = y[t] − (l[t−1] + b[t−1] + s[t−m])          sse = Σ e[t]²
    level   l[t] = α (y[t] − s[t−m]) + (1 − α)(l[t−1] + b[t−1])
    trend   b[t] = β (l[t] − l[t−1]) + (1 − β) b[t−1]
    season  s[t] = γ (y[t] − l[t−1] − b[t−1]) + (1 − γ) s[t−m]
    fcst    ŷ[T+h] = l[T] + h b[T] + s[T − m + 1 + (h − 1) mod m]

A series is a group key plus its weekly values. The weekly history is first
aggregated per (key, week), so the series of one key holds one value per
calendar week; collecting it into one ordered array therefore costs a bounded
number of elements however large the log is. The recursion runs JVM-side as
the higher-order `aggregate` function over that array. Only the estimated fit
needs numpy, and it receives one short array per key through `applyInPandas`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldcast.session import ship_package

PERIOD = 4
HORIZON = 6
# Relative tolerance under which two grid candidates' errors count as equal.
SSE_TIE_TOLERANCE = 1e-12


def weekly_series(history: DataFrame, keys: Sequence[str] = (), value: str = "avail") -> DataFrame:
    """One row per key: `y`, the weekly values from the key's first week to the
    last week of the whole table, 0.0 for weeks without rows, `n_weeks`, and that
    `last_week`, from which forecasts are dated.

    A missing week would otherwise shift the season. The table's last week is
    a window maximum over the per-key rows, one row per series.
    """
    per_key = history.groupBy(*keys).agg(
        F.min("week_start").alias("_first"),
        F.max("week_start").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("week_start", F.col(value).cast("double")))).alias("_m"),
    )
    per_key = per_key.withColumn("_table_last", F.max("_last").over(Window.partitionBy()))
    per_key = per_key.withColumn(
        "_weeks", F.sequence(F.col("_first"), F.col("_table_last"), F.expr("INTERVAL 7 DAYS"))
    ).withColumn("n_weeks", F.size("_weeks").cast("long"))
    y = F.transform(F.col("_weeks"), lambda d: F.coalesce(F.col("_m")[d], F.lit(0.0)))
    return per_key.select(*keys, y.alias("y"), "n_weeks", F.col("_table_last").alias("last_week"))


STATE = "struct<" + ", ".join(f"{c}: double" for c in ["l", "b", *(f"s{i}" for i in range(PERIOD)), "sse"]) + ">"


def fold_weeks(y: Column, alpha: Column, beta: Column, gamma: Column, keep: bool = False) -> Column:
    """The recursion over array `y` from the standard start state.

    With `keep`, the field `past` has the state after every value, oldest first.

    Start: level = mean of the first season, trend = (mean of the second season
    − level) / m, seasonal terms = first season − level. The accumulator keeps
    the last m seasonal terms oldest first, so no array is rewritten per step.
    """
    m = PERIOD
    first = sum((y[i] for i in range(m)), F.lit(0.0)) / F.lit(float(m))
    second = sum((y[i] for i in range(m, 2 * m)), F.lit(0.0)) / F.lit(float(m))
    init = F.struct(
        first.alias("l"),
        ((second - first) / F.lit(float(m))).alias("b"),
        *[(y[i] - first).alias(f"s{i}") for i in range(m)],
        F.lit(0.0).alias("sse"),
        *([F.array().cast(f"array<{STATE}>").alias("past")] if keep else []),
    )

    def step(acc: Column, yt: Column) -> Column:
        level, trend, s_old = acc["l"], acc["b"], acc["s0"]
        err = yt - (level + trend + s_old)
        new_level = alpha * (yt - s_old) + (F.lit(1.0) - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (F.lit(1.0) - beta) * trend
        new_season = gamma * (yt - level - trend) + (F.lit(1.0) - gamma) * s_old
        state = [
            new_level.alias("l"),
            new_trend.alias("b"),
            *[acc[f"s{i + 1}"].alias(f"s{i}") for i in range(m - 1)],
            new_season.alias(f"s{m - 1}"),
            (acc["sse"] + err * err).alias("sse"),
        ]
        return F.struct(*state, F.concat(acc["past"], F.array(F.struct(*state))).alias("past")) if keep else F.struct(*state)

    return F.aggregate(y, init, step)


def _state_columns(state: Column, ok: Column) -> list[Column]:
    return [
        F.when(ok, state["l"]).alias("level"),
        F.when(ok, state["b"]).alias("trend"),
        F.when(ok, F.array(*[state[f"s{i}"] for i in range(PERIOD)])).alias("season"),
        F.when(ok, state["sse"]).alias("sse"),
    ]


def holt_winters_smooth(
    series: DataFrame, keys: Sequence[str], alpha: float, beta: float, gamma: float
) -> DataFrame:
    """Final level, trend, last m seasonal terms (oldest first) and sse per series.

    Series shorter than two seasons get a null state, so one short series
    cannot fail the job.
    """
    ok = F.col("n_weeks") >= 2 * PERIOD
    state = fold_weeks(F.col("y"), F.lit(float(alpha)), F.lit(float(beta)), F.lit(float(gamma)))
    folded = series.withColumn("_st", F.when(ok, state))
    return folded.select(*keys, "n_weeks", *_state_columns(F.col("_st"), ok))


def weight_grid(df: DataFrame, steps: int = 10) -> DataFrame:
    """Adds every candidate (alpha, beta, gamma) on multiples of 1/steps with
    0 ≤ beta ≤ alpha ≤ 1 and 0 ≤ gamma ≤ 1 − alpha: one row per row and candidate.

    Generated per series by nested `explode(sequence(…))`, so no join is needed.
    """
    g = (
        df.withColumn("_a", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_a"))))
        .withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(steps) - F.col("_a"))))
    )
    return g.withColumns(
        {
            "alpha": F.col("_a") / F.lit(float(steps)),
            "beta": F.col("_b") / F.lit(float(steps)),
            "gamma": F.col("_g") / F.lit(float(steps)),
        }
    ).drop("_a", "_b", "_g")


def spread_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The series dealt out over all cores by key.

    The folds are CPU-bound, and few series may sit in one small partition after
    aggregation. What is made from a series stays where it is: windows over its
    keys need no further shuffle.
    """
    if not keys:
        return series
    return series.repartition(series.sparkSession.sparkContext.defaultParallelism, *keys)


def holt_winters_grid_fit(series: DataFrame, keys: Sequence[str], steps: int = 10) -> DataFrame:
    """Per series, the grid weights with the least sse and that run's final state.

    Ties within a relative 1e-12 go to the smallest alpha, then beta, then
    gamma. A series' candidates form one window partition of a fixed size (286
    for the 0.1 grid), independent of the data volume.
    """
    ok = F.col("n_weeks") >= 2 * PERIOD
    cand = weight_grid(spread_series(series, keys), steps)
    cand = cand.withColumn("_st", F.when(ok, fold_weeks(F.col("y"), F.col("alpha"), F.col("beta"), F.col("gamma"))))
    cand = cand.select(*keys, "alpha", "beta", "gamma", "_st")
    per_series = Window.partitionBy(*keys)
    cand = cand.withColumn("_min", F.min(F.col("_st.sse")).over(per_series))
    near = F.abs(F.col("_st.sse") - F.col("_min")) <= F.lit(SSE_TIE_TOLERANCE) * F.abs(F.col("_min"))
    best = cand.filter(near | F.col("_min").isNull()).withColumn(
        "_rank", F.row_number().over(per_series.orderBy("alpha", "beta", "gamma"))
    ).filter(F.col("_rank") == 1)
    fitted = F.col("_st").isNotNull()
    return best.select(
        *keys,
        *[F.when(fitted, F.col(w)).alias(w) for w in ("alpha", "beta", "gamma")],
        *_state_columns(F.col("_st"), fitted),
    )


def holt_winters_forecast(state: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Point forecasts for steps 1…horizon from each series' final state.

    No intervals and no clamp at zero. Series with a null state give no rows.
    """
    s = state.filter(F.col("level").isNotNull()).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    season = F.element_at(F.col("season"), F.pmod(F.col("step") - 1, F.lit(PERIOD)) + 1)
    extra = [c for c in ("alpha", "beta", "gamma") if c in state.columns]
    return s.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        *extra,
        (F.col("level") + F.col("step") * F.col("trend") + season).alias("forecast"),
    )


# ---------------------------------------------------------------------------
# Estimated fit: weights and start state by least squares (numpy per series).


def _affine_run(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray):
    """Run the recursion for K weight triples at once, tracking every quantity
    as an affine function of the start state (l, b, s0…s3).

    Each quantity is a (K, 7) array: column 0 is the part driven by the data,
    columns 1…6 the coefficients of the start state. Returns the errors
    (K, T, 7) and the final level, trend and seasonal terms.
    """
    k, m = len(a), PERIOD
    width = 3 + m
    level = np.zeros((k, width))
    level[:, 1] = 1.0
    trend = np.zeros((k, width))
    trend[:, 2] = 1.0
    seasons = []
    for j in range(m):
        s = np.zeros((k, width))
        s[:, 3 + j] = 1.0
        seasons.append(s)
    a, b, g = a[:, None], b[:, None], g[:, None]
    errors = np.empty((k, len(y), width))
    unit = np.zeros(width)
    for t, yt in enumerate(y):
        unit[0] = yt
        s_old = seasons[0]
        errors[:, t, :] = unit - (level + trend + s_old)
        new_level = a * (unit - s_old) + (1.0 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1.0 - b) * trend
        new_season = g * (unit - level - trend) + (1.0 - g) * s_old
        level, trend = new_level, new_trend
        seasons = seasons[1:] + [new_season]
    return errors, level, trend, seasons


def _best_start(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray):
    """For each weight triple, the start state with the least sse (minimum-norm
    least squares: level and season share one unidentified constant)."""
    errors, level, trend, seasons = _affine_run(y, a, b, g)
    const, design = errors[:, :, 0], errors[:, :, 1:]
    x = -np.einsum("kij,kj->ki", np.linalg.pinv(design), const)
    resid = const + np.einsum("ktj,kj->kt", design, x)
    sse = np.einsum("kt,kt->k", resid, resid)
    full = np.concatenate([np.ones((len(a), 1)), x], axis=1)
    final = [np.einsum("kj,kj->k", q, full) for q in [level, trend, *seasons]]
    return sse, x, final


def _candidates(center: tuple[float, float, float] | None, width: float, step: float):
    if center is None:
        axis = np.round(np.arange(0.0, 1.0 + 1e-9, step), 10)
        a, b, g = np.meshgrid(axis, axis, axis, indexing="ij")
    else:
        offs = np.round(np.arange(-width, width + 1e-9, step), 10)
        da, db, dg = np.meshgrid(offs, offs, offs, indexing="ij")
        a, b, g = center[0] + da, center[1] + db, center[2] + dg
    a, b, g = a.ravel(), b.ravel(), g.ravel()
    keep = (a >= 0) & (a <= 1) & (b >= 0) & (b <= a + 1e-12) & (g >= 0) & (g <= 1 - a + 1e-12)
    return np.clip(a[keep], 0, 1), np.clip(b[keep], 0, 1), np.clip(g[keep], 0, 1)


def estimate_weights(y: np.ndarray, rounds: Sequence[tuple[float, float]] = ((0.02, 0.1), (0.004, 0.02))):
    """Least-sse weights and start state for one series.

    A coarse 0.1 grid, then finer grids around the best point; the start state
    is solved exactly for every candidate.
    """
    a, b, g = _candidates(None, 0.0, 0.1)
    sse, x, final = _best_start(y, a, b, g)
    i = int(np.argmin(sse))
    best = (sse[i], (a[i], b[i], g[i]), x[i], [f[i] for f in final])
    for step, width in rounds:
        a, b, g = _candidates(best[1], width, step)
        sse, x, final = _best_start(y, a, b, g)
        i = int(np.argmin(sse))
        if sse[i] < best[0]:
            best = (sse[i], (a[i], b[i], g[i]), x[i], [f[i] for f in final])
    return best


def estimated_fit_schema(keys_schema: Sequence[T.StructField]) -> T.StructType:
    dbl = T.DoubleType()
    arr = T.ArrayType(dbl)
    fields = [
        T.StructField("n_weeks", T.LongType()),
        T.StructField("alpha", dbl),
        T.StructField("beta", dbl),
        T.StructField("gamma", dbl),
        T.StructField("initial_level", dbl),
        T.StructField("initial_trend", dbl),
        T.StructField("initial_season", arr),
        T.StructField("level", dbl),
        T.StructField("trend", dbl),
        T.StructField("season", arr),
        T.StructField("sse", dbl),
    ]
    return T.StructType(list(keys_schema) + fields)


def holt_winters_estimated_fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weights and start state per series by least one-step squared error.

    Runs `estimate_weights` once per series through `applyInPandas`; each group
    is one row holding one short array, so no task ever receives more than one
    series at a time.
    """
    ship_package(series.sparkSession)
    schema = estimated_fit_schema([series.schema[k] for k in keys])
    key_list = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            rec = {k: row[k] for k in key_list}
            y = np.asarray(row["y"], dtype=float)
            rec["n_weeks"] = int(len(y))
            if len(y) < 2 * PERIOD:
                rec.update({c: None for c in schema.fieldNames() if c not in rec})
            else:
                sse, (a, b, g), x, final = estimate_weights(y)
                rec.update(
                    alpha=float(a), beta=float(b), gamma=float(g),
                    initial_level=float(x[0]), initial_trend=float(x[1]),
                    initial_season=[float(v) for v in x[2:]],
                    level=float(final[0]), trend=float(final[1]),
                    season=[float(v) for v in final[2:]], sse=float(sse),
                )
            out.append(rec)
        return pd.DataFrame(out, columns=schema.fieldNames())

    if key_list:
        # Few series may sit in one small partition after aggregation; spread
        # them over all cores so the fits run side by side.
        spread = series.sparkSession.sparkContext.defaultParallelism
        return series.repartition(spread, *key_list).groupBy(*key_list).applyInPandas(fit, schema)
    return series.mapInPandas(lambda it: (fit(p) for p in it), schema)


def holt_winters_fit(series: DataFrame, keys: Sequence[str] = (), method: str = "estimated") -> DataFrame:
    """Fitted weights and final state per series: "estimated" solves the start
    state by least squares as well, "grid" searches the 0.1 grid from the
    standard start state."""
    if method == "grid":
        return holt_winters_grid_fit(series, keys)
    if method == "estimated":
        return holt_winters_estimated_fit(series, keys)
    raise ValueError(f"unknown Holt-Winters fit method: {method}")

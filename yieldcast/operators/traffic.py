"""Line-level operators on the delivery log: current versions, flags, filters.

A log line (log_id) may be loaded several times: exact repeats and later
corrections. The *current* row of a line is its version with the latest
`loaded_at`. It is picked with one hash shuffle on log_id and a sorted
`row_number` window; Spark also inserts a map-side group limit, so each task
ships at most one version per line. Catalyst prunes the columns a report does
not use below the window, so narrow reports shuffle narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldcast.functions import rules
from yieldcast.functions.rounding import as_decimal
from yieldcast.sources.tables import LOG_COLUMNS


def latest_version(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per `key`: the row with the greatest `order` value.

    Rows equal in (key, order) must be identical, so exact repeats count once
    whichever copy wins.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def current_rows(log: DataFrame) -> DataFrame:
    """The current version of every log line, with the 13 stored columns."""
    return latest_version(log.select(*LOG_COLUMNS), "log_id", "loaded_at")


def with_ivt_flag(
    log: DataFrame, max_ctr: float = rules.MAX_CTR, max_velocity: float = rules.MAX_VELOCITY
) -> DataFrame:
    """Add `is_ivt_flag` (int 0/1) to any frame with the log's measure columns."""
    return log.withColumn("is_ivt_flag", rules.ivt_flag(max_ctr, max_velocity))


def flagged_current(
    log: DataFrame, max_ctr: float = rules.MAX_CTR, max_velocity: float = rules.MAX_VELOCITY
) -> DataFrame:
    """Current rows with `is_ivt_flag`."""
    return with_ivt_flag(current_rows(log), max_ctr, max_velocity)


def flag_invalid_traffic(
    log: DataFrame, max_ctr: float = rules.MAX_CTR, max_velocity: float = rules.MAX_VELOCITY
) -> DataFrame:
    """Per current line: which of the three invalid-traffic rules fire, and the flag."""
    cur = current_rows(log)
    return cur.select(
        "log_id",
        "week_start",
        "ad_unit",
        rules.ctr_rule(max_ctr).alias("ctr_rule"),
        rules.velocity_rule(max_velocity).alias("velocity_rule"),
        rules.unbillable_rule().alias("unbillable_rule"),
        rules.ivt_flag(max_ctr, max_velocity).alias("is_ivt_flag"),
    )


def valid_traffic(
    log: DataFrame, max_ctr: float = rules.MAX_CTR, max_velocity: float = rules.MAX_VELOCITY
) -> DataFrame:
    """Current lines that no rule flags; a flagged line is dropped whole."""
    return current_rows(log).filter(~rules.is_flagged(max_ctr, max_velocity))


def campaign_window(log: DataFrame, start: str, end: str) -> DataFrame:
    """Valid current lines whose delivery week lies in [start, end].

    The week is that of a line's current version, so a line corrected to
    another week leaves its old one.
    """
    return valid_traffic(log).filter(F.col("week_start").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def delivery_metrics(log: DataFrame) -> DataFrame:
    """Computed revenue and sell-through beside each current line's reported values.

    expected revenue = served / 1000 × CPM on the exact decimal value, rounded
    to 2 dp half to even; computed sell-through = served / available.
    """
    cur = current_rows(log)
    served = F.col("impressions_served")
    expected = F.bround(served.cast("decimal(20,0)") * as_decimal("cpm_inr") / F.lit(1000), 2)
    computed_str = F.try_divide(served.cast("double"), F.col("impressions_available").cast("double"))
    return cur.select(
        "log_id",
        "week_start",
        "ad_unit",
        "impressions_available",
        "impressions_served",
        "revenue_inr",
        "cpm_inr",
        "sell_through_rate",
        expected.cast("double").alias("expected_revenue_inr"),
        F.when(F.col("impressions_available") != 0, computed_str).alias("computed_sell_through"),
        (as_decimal("revenue_inr") - expected).cast("double").alias("revenue_gap_inr"),
    )


def sample_rows(log: DataFrame, n: int = 400, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, valid lines) valid lines, without replacement.

    Each line gets a hash of (seed, log_id); the n smallest win, ties broken by
    log_id. Spark plans this as a top-k (TakeOrderedAndProject): every task
    keeps only its own n best rows, so the sample needs no global sort and its
    result does not depend on partitioning or input order.
    """
    valid = valid_traffic(log)
    key = F.xxhash64(F.lit(seed), F.col("log_id"))
    return valid.withColumn("_k", key).orderBy("_k", "log_id").limit(n).drop("_k")

"""Invalid-traffic rules as column expressions.

Each rule is strict and never null: a comparison with a null input counts as
false, so a line with an unknown click-through rate is judged by the other
rules only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds: a click-through rate above 35% or a delivery velocity
# above 400 impressions per hour is implausible for real users.
MAX_CTR = 0.35
MAX_VELOCITY = 400.0


def _never_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def ctr_rule(max_ctr: float = MAX_CTR) -> Column:
    return _never_null(F.col("ctr_simulated") > F.lit(max_ctr))


def velocity_rule(max_velocity: float = MAX_VELOCITY) -> Column:
    return _never_null(F.col("imp_velocity_per_hr") > F.lit(max_velocity))


def unbillable_rule() -> Column:
    """Served impressions that earned nothing."""
    return _never_null((F.col("revenue_inr") == 0) & (F.col("impressions_served") > 0))


def is_flagged(max_ctr: float = MAX_CTR, max_velocity: float = MAX_VELOCITY) -> Column:
    return ctr_rule(max_ctr) | velocity_rule(max_velocity) | unbillable_rule()


def ivt_flag(max_ctr: float = MAX_CTR, max_velocity: float = MAX_VELOCITY) -> Column:
    """1 if any rule fires, else 0, as an int."""
    return F.when(is_flagged(max_ctr, max_velocity), 1).otherwise(0).cast("int")


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")

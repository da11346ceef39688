"""Column expressions shared by the analyses.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dataset's time axis: day 1 is 2023-01-01 and the data run to day 711.
ANCHOR_DATE = "2023-01-01"
LAST_DAY = 711
# Weeks 1..16 are ramp-up, week 102 onwards is truncated; 17..101 is steady state.
RAMPUP_LAST_WEEK = 16
TRUNCATION_FIRST_WEEK = 102
STEADY_FIRST_WEEK = RAMPUP_LAST_WEEK + 1
STEADY_LAST_WEEK = TRUNCATION_FIRST_WEEK - 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Going through ``decimal(38,10)`` rounds the shortest decimal form of a
    double, so 2.675 rounds to 2.68 the way a person reading it expects.
    """
    return F.round(col(c).cast("decimal(38,10)"), places).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def day_to_date(day: str | Column, anchor: str = ANCHOR_DATE) -> Column:
    return F.date_add(F.lit(anchor).cast("date"), col(day) - 1)


def week_num(day: str | Column) -> Column:
    """ceil(day / 7) in integer arithmetic."""
    return F.floor((col(day) + 6) / 7).cast("int")


def is_steady_day(day: str | Column) -> Column:
    """Days whose week is in the steady-state window (weeks 17..101).

    Stated as the equivalent day range so the filter reaches the Parquet scan.
    """
    return col(day).between((STEADY_FIRST_WEEK - 1) * 7 + 1, STEADY_LAST_WEEK * 7)


def window_flag(week: str | Column) -> Column:
    w = col(week)
    return (F.when(w <= RAMPUP_LAST_WEEK, F.lit("Ramp-up (Wks 1-16)"))
            .when(w >= TRUNCATION_FIRST_WEEK, F.lit("Truncation (Wk 102)"))
            .otherwise(F.lit("Steady state")))


def clean_text(c: str | Column) -> Column:
    """Trimmed text with empty as NULL."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def whole_number(c: str | Column) -> Column:
    """Text that is a whole number after trimming, as bigint; otherwise NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def abs0(c: str | Column) -> Column:
    """|c| with NULL as 0."""
    return F.abs(F.coalesce(col(c), F.lit(0)))

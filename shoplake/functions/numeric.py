"""Exact money and ratio arithmetic, rounded half up (away from zero) only at the end.

Amounts are summed as whole billionths in a decimal, so totals do not depend on
partition order, and sums and means are rounded once, by integer division. Amounts
too large for that (and NaN and infinity) are summed as doubles; they affect their own
group only. Ratios of counts are rounded with integer arithmetic as well.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Amounts from here on are beyond exact sums; a double has no decimals left at this size.
BEYOND_EXACT = 1e15
_CENT = 10_000_000  # billionths


def is_beyond_exact(amount: Column) -> Column:
    """Whether an amount is NaN, infinite or too large to be summed exactly."""
    return F.isnan(amount) | (F.abs(amount) >= F.lit(BEYOND_EXACT))


def billionths(amount: Column) -> Column:
    """An amount in whole billionths; null for those beyond exact sums."""
    exact = F.when(~is_beyond_exact(amount), amount.cast("decimal(24,9)"))
    return (exact * F.lit(Decimal(10**9))).cast("decimal(25,0)")


def rounded_money(total: Column, beyond: Column, count: Column | None = None) -> Column:
    """A total of billionths, or its mean over ``count`` amounts, rounded half up to 2 decimals.

    ``beyond`` is the double sum of the amounts beyond exact sums, null without any.
    """
    n = F.lit(1) if count is None else count
    per_cent = n.cast("decimal(20,0)") * F.lit(Decimal(2 * _CENT))
    doubled = F.abs(total) * F.lit(Decimal(2)) + per_cent / 2
    cents = (doubled - doubled % F.when(n != 0, per_cent)).cast("decimal(38,0)") / F.when(n != 0, per_cent)
    exact = cents.cast("decimal(36,0)") * F.lit(Decimal("0.01"))
    signed = F.when(total < 0, -exact).otherwise(exact).cast("double")
    inexact = beyond + F.coalesce(total.cast("double") / 1e9, F.lit(0.0))
    return F.when(beyond.isNotNull(), inexact / n if count is not None else inexact).otherwise(signed)


def money_sum(amount: Column) -> Column:
    """Exact sum of non-null amounts, rounded half up to 2 decimals, as a double.

    Null when no amount is present; NaN when any amount is NaN; +/-infinity when an
    infinite amount is present (and no NaN).
    """
    return rounded_money(F.sum(billionths(amount)), F.sum(F.when(is_beyond_exact(amount), amount)))


def money_avg(amount: Column) -> Column:
    """Exact mean of non-null amounts, rounded half up to 2 decimals, as a double."""
    return rounded_money(
        F.sum(billionths(amount)), F.sum(F.when(is_beyond_exact(amount), amount)), F.count(amount)
    )


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are integers and are divided as such, so a value that lies exactly
    half-way always rounds away from zero. Null for a zero denominator.
    """
    factor = 10**scale
    num = numerator.cast("decimal(20,0)")
    den = F.when(denominator != 0, denominator.cast("decimal(20,0)"))
    rounded = F.call_function("div", F.abs(num) * F.lit(Decimal(2 * factor)) + den, den * F.lit(Decimal(2)))
    return F.when(num < 0, -rounded).otherwise(rounded).cast("long") / F.lit(float(factor))


def truncate_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` truncated toward zero to ``scale`` decimals (non-negative inputs)."""
    factor = 10**scale
    num = numerator.cast("long") * F.lit(factor)
    den = F.when(denominator != 0, denominator.cast("long"))
    return F.call_function("div", num, den) / F.lit(float(factor))


def percent(part: Column, whole: Column) -> Column:
    """``part x 100 / whole`` rounded half up to 2 decimals, exactly."""
    return round_ratio(part.cast("long") * F.lit(100), whole)

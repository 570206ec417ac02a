"""Fees, net revenue, occupancy and margin, computed in exact decimals and rounded once, half away from zero."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schemas import AMOUNT, TOTAL

FeeTiers = Mapping[str, int | Decimal]

# Platform fee percentage by city, and the default for all other cities.
FEE_TIERS: FeeTiers = {"São Paulo": 15, "Rio de Janeiro": 12}
DEFAULT_FEE = 18
# Fixed denominator for occupancy, regardless of the length of the month.
OCCUPANCY_BASIS_DAYS = 30

# Quotients above this bound overflow AMOUNT; those below it fit in 64 bits when expressed in half cents.
_QUOTIENT_BOUND = 2e16


def to_amount(value: Column) -> Column:
    """Round to two decimal places. A value that overflows ``AMOUNT`` becomes null instead of failing the job."""
    return value.try_cast(AMOUNT)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an amount, or null unless the denominator is positive.

    Decimal division may round to as few as six places, and double rounding can be off by a cent. Integer division
    into half cents truncates instead, so the final result equals the exact quotient rounded once.
    """
    half_cents = F.call_function("div", numerator * F.lit(Decimal(200)), denominator)
    is_in_range = (
        F.abs(numerator.cast("double")) < denominator.cast("double") * _QUOTIENT_BOUND
    )
    return F.when(is_in_range, to_amount(half_cents * F.lit(Decimal("0.005"))))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null unless ``total`` is positive."""
    return safe_divide(part * F.lit(Decimal(100)), total)


def percent_of(amount: Column, rate_pct: Column) -> Column:
    """Return ``rate_pct`` percent of ``amount``, without rounding."""
    return amount * rate_pct * F.lit(Decimal("0.01"))


def sum_amounts(amounts: Column | str) -> Column:
    """Return an aggregate that sums the non-null amounts, or is 0 if there are none."""
    return coalesce_zero(F.sum(amounts)).cast(TOTAL)


def coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def platform_fee(
    city: Column, tiers: FeeTiers = FEE_TIERS, default: int | Decimal = DEFAULT_FEE
) -> Column:
    """Return the fee percentage for a city. Tiers require an exact match on the city name."""
    return F.coalesce(
        *(F.when(city == name, fee) for name, fee in tiers.items()), F.lit(default)
    ).cast(AMOUNT)


def net_revenue(gross: Column, fee_pct: Column, extra_cost: Column) -> Column:
    """Return gross revenue minus the platform fee and extra cost. The result can be negative."""
    return to_amount(gross - percent_of(gross, fee_pct) - extra_cost)


def occupancy_pct(occupied_days: Column, basis: int = OCCUPANCY_BASIS_DAYS) -> Column:
    """Return occupied days as a percentage of ``basis``. The result is not capped, so 31 days yield 103.33."""
    return to_amount(occupied_days * F.lit(Decimal(100)) / basis)


def margin_pct(net: Column, gross: Column) -> Column:
    """Return net as a percentage of gross. Null for a month without revenue, even if it made a loss."""
    return percentage(net, gross)


def reconcile_gross(financial_gross: Column, booking_gross: Column) -> Column:
    """Return the financial gross, even if it is 0, falling back to the booking gross when it is null."""
    return F.coalesce(financial_gross, booking_gross)

"""Exact money arithmetic in BRL."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlebook.schemas import MONEY, MONEY_TOTAL


def cents_to_brl(cents: Column) -> Column:
    """Convert integer cents to BRL. Exact for any 64-bit value."""
    return (cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def revenue_impact(status: Column, amount: Column) -> Column:
    """Return the amount if captured, its negation if refunded or charged back, and null otherwise."""
    return F.when(status == "captured", amount).when(
        status.isin("refunded", "chargeback"), -amount
    )


def sum_money(amount: Column | str) -> Column:
    """Sum BRL amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column) -> Column:
    """Replace a null BRL total with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def prorate_cents(
    cents: Column, weight: Column, total_weight: Column
) -> tuple[Column, Column]:
    """Return the floor and remainder of `cents * weight / total_weight`. Exact for 64-bit values.

    The weights are integer-valued decimals. Decimal division is slow, so it is only used as a
    fallback for the rare rows where 64-bit arithmetic overflows.
    """

    def floor_div(dividend: Column, divisor: Column) -> Column:
        truncated_quotient = F.call_function("div", dividend, divisor)
        return truncated_quotient - ((dividend < 0) & (dividend % divisor != 0)).cast(
            "long"
        )

    long_operands = F.try_multiply(
        cents, weight.try_cast("long")
    ), total_weight.try_cast("long")
    decimal_operands = cents.cast("decimal(19,0)") * weight, total_weight
    return F.coalesce(
        floor_div(*long_operands), floor_div(*decimal_operands)
    ), F.coalesce(F.pmod(*long_operands), F.pmod(*decimal_operands))

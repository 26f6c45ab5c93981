"""Shared column expressions.

Money stays decimal end to end. Ratios are rounded half away from zero to two
decimals *exactly*: the quotient is taken in integer hundredths and corrected
with its remainder, so a value such as 12.345 never becomes 12.34 through an
intermediate binary or scale-limited decimal step. Every expression here is a
built-in Catalyst expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in funnel order; any other value, and null, sits at position 0.
STAGES: tuple[str, ...] = ("created", "paid", "shipped", "delivered", "returned")

# Movement types whose quantity_delta adds stock as stored; every other type,
# null included, is negated.
INFLOW_TYPES: tuple[str, ...] = ("inbound", "return")

MONEY_OUT = "decimal(38,2)"
_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to the report money type, ``decimal(38,2)``."""
    return _col(c).cast(MONEY_OUT)


def r2(c: Column | str) -> Column:
    """Round half away from zero to 2 decimals, as ``decimal(38,2)``."""
    return F.round(_col(c).cast(MONEY_OUT), 2).cast(MONEY_OUT)


def count_rows() -> Column:
    """Number of rows in the group (``COUNT(*)``)."""
    return F.count(F.lit(1))


def rounded_ratio(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 decimals, exactly.

    Operands may be integers or decimals with at most two decimals. The result
    is ``decimal(38,2)``; it is null when ``den`` is null or zero, or when
    ``num`` is null.
    """
    n = (_col(num).cast(MONEY_OUT) * F.lit(10000 * factor)).cast(_WHOLE)
    d = (_col(den).cast(MONEY_OUT) * F.lit(100)).cast(_WHOLE)
    a = F.abs(n)
    b = F.abs(F.when(d != 0, d))
    # floor(a / b) from a scale-limited decimal quotient may be one off; the
    # remainder test below repairs it, so q is the exact integer quotient.
    q0 = F.floor(a / b).cast(_WHOLE)
    r0 = a - q0 * b
    q = F.when(r0 < 0, q0 - 1).when(r0 >= b, q0 + 1).otherwise(q0)
    r = a - q * b
    rounded = F.when(r * 2 >= b, q + 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return (signed.cast(_WHOLE) * F.lit(Decimal("0.01"))).cast(MONEY_OUT)


def pct(a: Column | str, b: Column | str) -> Column:
    """Percentage ``100 * a / b`` rounded to 2 decimals; null when ``b`` is 0 or null."""
    return rounded_ratio(a, b, 100)


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``YYYY-MM`` text (sorts chronologically)."""
    return F.date_format(_col(ts), "yyyy-MM")


def stage_position(status: Column | str, stages: tuple[str, ...] = STAGES) -> Column:
    """1-based position of ``status`` in ``stages``; 0 when absent or null."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in stages]), _col(status)).cast("int"),
        F.lit(0),
    )


def signed_delta(
    movement_type: Column | str = "movement_type",
    quantity_delta: Column | str = "quantity_delta",
    inflow_types: tuple[str, ...] = INFLOW_TYPES,
) -> Column:
    """Stock change of a movement: the delta as stored for inflow types, else its negation.

    A null type is not an inflow type, so its delta is negated too. This
    assumes outflows (sales, transfers) are stored as positive quantities.
    """
    q = _col(quantity_delta).cast("bigint")
    return F.when(_col(movement_type).isin(*inflow_types), q).otherwise(-q)

"""SQL text for the DuckDB reference queries that sit beside each report.

These produce the same exact half-away-from-zero rounding as
:func:`shoplens.functions.measures.rounded_ratio`, written for DuckDB, whose
decimal division returns a double. The quotient is taken in ``HUGEINT``
hundredths instead.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, factor: int = 1) -> str:
    """DuckDB text for ``round(factor * num / den, 2)``, null when ``den`` is 0 or null."""
    n = f"CAST(CAST({num} AS DECIMAL(38,2)) * {10000 * factor} AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    return (
        f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs(nullif({d}, 0))))"
        f" AS DECIMAL(38,0)) * 0.01)"
    )


def sql_pct(a: str, b: str) -> str:
    """DuckDB text for ``round(100 * a / b, 2)``, null when ``b`` is 0 or null."""
    return sql_ratio(a, b, 100)


def sql_money(x: str) -> str:
    """DuckDB text casting to the report money type."""
    return f"CAST({x} AS DECIMAL(38,2))"


def sql_signed(type_col: str = "movement_type", qty_col: str = "quantity_delta") -> str:
    """DuckDB text for the signed stock change of a movement."""
    return f"(CASE WHEN {type_col} IN ('inbound', 'return') THEN {qty_col} ELSE -{qty_col} END)"

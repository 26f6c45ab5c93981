"""Column expressions shared by the reports: money, ratios, labels, signs."""

from shoplens.functions.measures import (
    INFLOW_TYPES,
    STAGES,
    count_rows,
    money,
    month_label,
    pct,
    r2,
    rounded_ratio,
    signed_delta,
    stage_position,
)

__all__ = [
    "INFLOW_TYPES",
    "STAGES",
    "count_rows",
    "money",
    "month_label",
    "pct",
    "r2",
    "rounded_ratio",
    "signed_delta",
    "stage_position",
]

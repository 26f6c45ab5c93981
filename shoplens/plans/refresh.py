"""Recompute and write every report as a table in one run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import common, facts, funnel, inventory, performance, retention, returns, revenue
from shoplens.plans.storage import PARALLEL_WRITES, output_dir, row_counts, table_path, write_table, write_tables
from shoplens.sources.tables import RetailTables

# The reporting tables, by name, in the order they are written.
REPORTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "order_revenue": revenue.order_revenue,
    "executive_kpis": revenue.executive_kpis,
    "revenue_by_store": revenue.revenue_by_store,
    "revenue_by_channel": revenue.revenue_by_channel,
    "monthly_revenue_trend": revenue.monthly_revenue_trend,
    "funnel_counts": funnel.funnel_counts,
    "funnel_share": funnel.funnel_share,
    "funnel_revenue": funnel.funnel_revenue,
    "funnel_conversion": funnel.funnel_conversion,
    "total_refunds": funnel.total_refunds,
    "order_return_rate": funnel.order_return_rate,
    "revenue_loss_from_returns": funnel.revenue_loss_from_returns,
    "funnel_by_channel": funnel.funnel_by_channel,
    "customer_order_sequence": retention.customer_order_sequence,
    "repeat_customer_rate": retention.repeat_customer_rate,
    "orders_per_customer": retention.orders_per_customer,
    "first_vs_repeat_revenue": retention.first_vs_repeat_revenue,
    "cohort_retention": retention.cohort_retention,
    "retention_by_segment": retention.retention_by_segment,
    "ltv_by_segment": retention.ltv_by_segment,
    "cohort_revenue_retention": facts.cohort_revenue_retention,
    "segment_channel_revenue": facts.segment_channel_revenue,
    "product_revenue": performance.product_revenue,
    "product_revenue_rank": performance.product_revenue_rank,
    "top_products_per_category": performance.top_products_per_category,
    "category_revenue_share": performance.category_revenue_share,
    "store_revenue_rank": performance.store_revenue_rank,
    "store_revenue_share": performance.store_revenue_share,
    "store_running_revenue": performance.store_running_revenue,
    "product_profitability": performance.product_profitability,
    "return_exposure": returns.return_exposure,
    "returns_by_reason": returns.returns_by_reason,
    "product_return_risk": returns.product_return_risk,
    "revenue_vs_refunds": returns.revenue_vs_refunds,
    "store_return_rate": returns.store_return_rate,
    "profit_after_returns": returns.profit_after_returns,
    "inventory_ledger": inventory.inventory_ledger,
    "net_inventory_change": inventory.net_inventory_change,
    "store_inventory_pressure": inventory.store_inventory_pressure,
    "returns_restocked": inventory.returns_restocked,
    "inventory_vs_sales": inventory.inventory_vs_sales,
    "inventory_running_flow": inventory.inventory_running_flow,
    "inventory_as_of": inventory.inventory_as_of,
    "delivery_lead_times": facts.delivery_lead_times,
    "order_facts": facts.order_facts,
    "customer_value_summary": facts.customer_value_summary,
    "store_scorecard": facts.store_scorecard,
    "product_scorecard": facts.product_scorecard,
    "monthly_kpi_trend": facts.monthly_kpi_trend,
}


# Intermediates that many reports share; the refresh stores each once and serves it to every report.
SHARED_BLOCKS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "line_totals_per_order": common.line_totals_per_order,
    "refunds_per_order": common.refunds_per_order,
    "sales_per_product": common.sales_per_product,
    "returns_per_product": common.returns_per_product,
}


def refresh_reporting_tables(
    spark: SparkSession, source: str, target: str | None = None, parallel_writes: int = PARALLEL_WRITES
) -> DataFrame:
    """Write every report in :data:`REPORTS` as a table under ``target``; return their row counts.

    The per-order and per-product aggregates in :data:`SHARED_BLOCKS` are
    written once under ``_shared/`` and read back, so the order lines are
    aggregated once for the whole refresh instead of once per report, and
    every report's lineage starts at a stored table. So is one row per order with
    all its measures, which saves most reports the joins on order id. Up to
    ``parallel_writes`` tables are written at the same time. Each table is
    overwritten, so a rerun replaces the previous refresh.
    """
    target = output_dir(spark, target, "refresh_reporting_tables")
    tables = RetailTables.from_parquet(spark, source)
    tables.resolve_all()
    returned = table_path(target, "_shared/returned_lines")
    write_table(common.returned_lines(tables), returned)
    tables = tables.with_shared(returned_lines=spark.read.parquet(returned))
    shared_paths = {name: table_path(target, f"_shared/{name}") for name in SHARED_BLOCKS}
    write_tables({name: (lambda b=build: b(tables)) for name, build in SHARED_BLOCKS.items()}, shared_paths, parallel_writes)
    tables = tables.with_shared(**{name: spark.read.parquet(path) for name, path in shared_paths.items()})
    measured = table_path(target, "_shared/order_measures")
    write_table(facts.order_measures(tables), measured)
    measures = spark.read.parquet(measured)
    with_lines = measures.where("lines IS NOT NULL").select(*facts.ORDER_COLUMNS, "net_revenue", "total_discount", "lines", "units")
    tables = tables.with_shared(order_measures=measures, order_totals=measures, order_refunds=measures, order_revenue_base=with_lines)
    written = {name: table_path(target, name) for name in REPORTS}
    write_tables({name: (lambda r=report: r(tables)) for name, report in REPORTS.items()}, written, parallel_writes)
    return row_counts(spark, written, "rows")

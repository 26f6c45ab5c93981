"""Every report as a job over a folder of stored tables.

Each function here takes ``(spark, root)``, where ``root`` holds the retail
tables as ``NAME.parquet``, and returns the report's lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    affinity,
    approx,
    facts,
    funnel,
    inventory,
    performance,
    retention,
    returns,
    revenue,
    stock,
    validation,
)
from shoplens.plans.storage import output_dir, table_path, write_table
from shoplens.sources.tables import RetailTables, table_scan

Report = Callable[[RetailTables], DataFrame]
Job = Callable[[SparkSession, str], DataFrame]


def over_tables(report: Report) -> Job:
    """Turn a report on a table bundle into a job on a folder of Parquet tables."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(RetailTables.from_parquet(spark, root))

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    return job



# revenue
order_revenue = over_tables(revenue.order_revenue)
executive_kpis = over_tables(revenue.executive_kpis)
revenue_by_store = over_tables(revenue.revenue_by_store)
revenue_by_channel = over_tables(revenue.revenue_by_channel)
monthly_revenue_trend = over_tables(revenue.monthly_revenue_trend)
revenue_subtotals = over_tables(revenue.revenue_subtotals)

# validation
orders_without_customers = over_tables(validation.orders_without_customers)
orders_without_items = over_tables(validation.orders_without_items)
items_without_products = over_tables(validation.items_without_products)
orders_without_shipments = over_tables(validation.orders_without_shipments)
line_amount_mismatch = over_tables(validation.line_amount_mismatch)
non_positive_lines = over_tables(validation.non_positive_lines)
returns_without_items = over_tables(validation.returns_without_items)
excess_return_quantity = over_tables(validation.excess_return_quantity)
excess_refund = over_tables(validation.excess_refund)
delivered_without_timestamp = over_tables(validation.delivered_without_timestamp)
shipped_before_ordered = over_tables(validation.shipped_before_ordered)
movement_types = over_tables(validation.movement_types)
invalid_movement_signs = over_tables(validation.invalid_movement_signs)

# funnel
funnel_counts = over_tables(funnel.funnel_counts)
funnel_share = over_tables(funnel.funnel_share)
funnel_revenue = over_tables(funnel.funnel_revenue)
funnel_conversion = over_tables(funnel.funnel_conversion)
total_refunds = over_tables(funnel.total_refunds)
order_return_rate = over_tables(funnel.order_return_rate)
revenue_loss_from_returns = over_tables(funnel.revenue_loss_from_returns)
funnel_by_channel = over_tables(funnel.funnel_by_channel)

# retention
customer_order_sequence = over_tables(retention.customer_order_sequence)
repeat_customer_rate = over_tables(retention.repeat_customer_rate)
orders_per_customer = over_tables(retention.orders_per_customer)
first_vs_repeat_revenue = over_tables(retention.first_vs_repeat_revenue)
cohort_retention = over_tables(retention.cohort_retention)
retention_by_segment = over_tables(retention.retention_by_segment)
ltv_by_segment = over_tables(retention.ltv_by_segment)
time_to_next_order = over_tables(retention.time_to_next_order)

# performance
product_revenue = over_tables(performance.product_revenue)
product_revenue_rank = over_tables(performance.product_revenue_rank)
top_products_per_category = over_tables(performance.top_products_per_category)
category_revenue_share = over_tables(performance.category_revenue_share)
store_revenue_rank = over_tables(performance.store_revenue_rank)
store_revenue_share = over_tables(performance.store_revenue_share)
store_running_revenue = over_tables(performance.store_running_revenue)
product_profitability = over_tables(performance.product_profitability)

# returns
return_exposure = over_tables(returns.return_exposure)
returns_by_reason = over_tables(returns.returns_by_reason)
product_return_risk = over_tables(returns.product_return_risk)
revenue_vs_refunds = over_tables(returns.revenue_vs_refunds)
store_return_rate = over_tables(returns.store_return_rate)
profit_after_returns = over_tables(returns.profit_after_returns)
discount_depth_report = over_tables(returns.discount_depth_report)

# inventory
inventory_ledger = over_tables(inventory.inventory_ledger)
net_inventory_change = over_tables(inventory.net_inventory_change)
store_inventory_pressure = over_tables(inventory.store_inventory_pressure)
returns_restocked = over_tables(inventory.returns_restocked)
inventory_vs_sales = over_tables(inventory.inventory_vs_sales)
inventory_running_flow = over_tables(inventory.inventory_running_flow)
inventory_as_of = over_tables(inventory.inventory_as_of)
stock_change_at_sale = over_tables(stock.stock_change_at_sale)

# facts and scorecards
customer_value_summary = over_tables(facts.customer_value_summary)
store_scorecard = over_tables(facts.store_scorecard)
product_scorecard = over_tables(facts.product_scorecard)
monthly_kpi_trend = over_tables(facts.monthly_kpi_trend)
segment_channel_revenue = over_tables(facts.segment_channel_revenue)
cohort_revenue_retention = over_tables(facts.cohort_revenue_retention)
delivery_lead_times = over_tables(facts.delivery_lead_times)
duplicate_movement_report = over_tables(facts.duplicate_movement_report)

# approximate reports and basket affinity
approx_monthly_buyers = over_tables(approx.approx_monthly_buyers)
approx_order_value_quantiles = over_tables(approx.approx_order_value_quantiles)
approx_top_products = over_tables(approx.approx_top_products)
product_pair_affinity = over_tables(affinity.product_pair_affinity)


def order_headers_scan(spark: SparkSession, root: str) -> DataFrame:
    """Full read of the order_headers table: every column, every row, as stored."""
    return table_scan(spark, root, "order_headers")


def stock_age_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Age of each receipt of stock. Running totals that later steps read more than once are stored under ``target``."""
    target = output_dir(spark, target, "stock_age_report")

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = table_path(target, f"_{name}")
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    return stock.stock_age_report(RetailTables.from_parquet(spark, root), keep)

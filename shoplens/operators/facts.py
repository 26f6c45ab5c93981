"""Wide fact tables and scorecards: one row per order, customer, store or product.

All of them start from :func:`order_measures`, one row per order header with
its line, refund and shipment aggregates. Each aggregate is computed per
``order_id`` first, so the joins that assemble the row are co-partitioned
on ``order_id`` and hot customers or products never become join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows, money, month_label, rounded_ratio
from shoplens.functions.sqltext import sql_ratio, sql_signed
from shoplens.operators.common import (
    line_totals_per_order,
    order_totals,
    refunds_per_order,
    returns_per_product,
    sales_per_product,
    with_signed_delta,
)
from shoplens.sources.tables import RetailTables

ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_datetime", "status", "sales_channel", "payment_method")


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(38,2)")


def shipments_per_order(t: RetailTables) -> DataFrame:
    """Per ``order_id``: earliest shipped_at and latest delivered_at; repeated rows change nothing."""
    return t.shipments.groupBy("order_id").agg(
        F.min("shipped_at").alias("first_shipped_at"), F.max("delivered_at").alias("last_delivered_at")
    )


def order_measures(t: RetailTables, with_shipments: bool = True) -> DataFrame:
    """Every order header with its revenue, discounts, lines, units, return rows, refunds and shipping times."""
    out = t.shared("order_measures", lambda: _build_order_measures(t, with_shipments))
    return out if with_shipments else out.drop("first_shipped_at", "last_delivered_at")


def _build_order_measures(t: RetailTables, with_shipments: bool) -> DataFrame:
    out = (
        t.order_headers.select(*ORDER_COLUMNS)
        .join(line_totals_per_order(t), "order_id", "left")
        .join(refunds_per_order(t), "order_id", "left")
    )
    if with_shipments:
        out = out.join(shipments_per_order(t), "order_id", "left")
    return out


def order_facts(t: RetailTables) -> DataFrame:
    """One wide row per order header, with or without lines."""
    return order_measures(t).select(
        *ORDER_COLUMNS,
        money("net_revenue").alias("net_revenue"),
        money("total_discount").alias("total_discount"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(money("refunds"), _zero_money()).alias("refunded_amount"),
        "first_shipped_at",
        "last_delivered_at",
    )


ORDER_FACTS_SQL = """
WITH l AS (
  SELECT order_id, SUM(line_amount) AS net_revenue, SUM(discount) AS total_discount, COUNT(*) AS lines, SUM(quantity) AS units
  FROM order_items GROUP BY order_id
), r AS (
  SELECT i.order_id, SUM(r.refund_amount) AS refunds FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
  GROUP BY i.order_id
), s AS (SELECT order_id, MIN(shipped_at) AS first_shipped_at, MAX(delivered_at) AS last_delivered_at FROM shipments GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.store_id, o.order_datetime, o.status, o.sales_channel, o.payment_method,
       CAST(l.net_revenue AS DECIMAL(38,2)) AS net_revenue, CAST(l.total_discount AS DECIMAL(38,2)) AS total_discount,
       CAST(COALESCE(l.lines, 0) AS BIGINT) AS lines, CAST(COALESCE(l.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS refunded_amount, s.first_shipped_at, s.last_delivered_at
FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN r ON o.order_id = r.order_id
LEFT JOIN s ON o.order_id = s.order_id
"""


def customer_value_summary(t: RetailTables) -> DataFrame:
    """One row per customer: orders, first and last order, revenue, refunds and repeat flag.

    Orders of unknown or null customers are ignored; customers without orders
    get zeros and null dates.
    """
    per_customer = (
        order_measures(t, with_shipments=False)
        .groupBy("customer_id")
        .agg(
            count_rows().alias("orders"),
            F.min("order_datetime").alias("first_order_at"),
            F.max("order_datetime").alias("last_order_at"),
            F.sum("net_revenue").alias("revenue"),
            F.sum("refunds").alias("refunds"),
        )
    )
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return (
        t.customers.select("customer_id", "segment")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            orders.alias("orders"),
            "first_order_at",
            "last_order_at",
            F.coalesce(money("revenue"), _zero_money()).alias("revenue"),
            F.coalesce(money("refunds"), _zero_money()).alias("refunds"),
            (orders >= 2).alias("is_repeat"),
        )
    )


CUSTOMER_VALUE_SUMMARY_SQL = """
WITH l AS (SELECT order_id, SUM(line_amount) AS net FROM order_items GROUP BY order_id),
r AS (
  SELECT i.order_id, SUM(r.refund_amount) AS refunds FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
  GROUP BY i.order_id
), c AS (
  SELECT o.customer_id, COUNT(*) AS orders, MIN(o.order_datetime) AS first_order_at, MAX(o.order_datetime) AS last_order_at,
         SUM(l.net) AS revenue, SUM(r.refunds) AS refunds
  FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN r ON o.order_id = r.order_id GROUP BY o.customer_id
)
SELECT cu.customer_id, cu.segment, CAST(COALESCE(c.orders, 0) AS BIGINT) AS orders, c.first_order_at, c.last_order_at,
       CAST(COALESCE(c.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(c.refunds, 0) AS DECIMAL(38,2)) AS refunds,
       COALESCE(c.orders, 0) >= 2 AS is_repeat
FROM customers cu LEFT JOIN c ON cu.customer_id = c.customer_id
"""


def _net_per(t: RetailTables, key: str) -> DataFrame:
    return with_signed_delta(t.inventory_movements).groupBy(key).agg(F.sum("signed").alias("net_inventory_change"))


def store_scorecard(t: RetailTables) -> DataFrame:
    """One row per store id: orders, revenue, return rows, refunds and net stock change."""
    per_store = (
        order_measures(t, with_shipments=False)
        .groupBy("store_id")
        .agg(
            count_rows().alias("orders"),
            F.sum("net_revenue").alias("revenue"),
            F.sum("returns").alias("returns"),
            F.sum("refunds").alias("refunds"),
        )
    )
    return (
        t.stores.select("store_id", "store_name")
        .join(per_store, "store_id", "left")
        .join(_net_per(t, "store_id"), "store_id", "left")
        .select(
            "store_id",
            "store_name",
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(money("revenue"), _zero_money()).alias("revenue"),
            F.coalesce(F.col("returns"), F.lit(0)).cast("bigint").alias("returns"),
            F.coalesce(money("refunds"), _zero_money()).alias("refund_amount"),
            F.coalesce(F.col("net_inventory_change"), F.lit(0)).cast("bigint").alias("net_inventory_change"),
        )
    )


STORE_SCORECARD_SQL = f"""
WITH l AS (SELECT order_id, SUM(line_amount) AS net FROM order_items GROUP BY order_id),
r AS (
  SELECT i.order_id, COUNT(*) AS returns, SUM(r.refund_amount) AS refunds
  FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id GROUP BY i.order_id
), o AS (
  SELECT o.store_id, COUNT(*) AS orders, SUM(l.net) AS revenue, SUM(r.returns) AS returns, SUM(r.refunds) AS refunds
  FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN r ON o.order_id = r.order_id GROUP BY o.store_id
), m AS (SELECT store_id, SUM({sql_signed()}) AS net FROM inventory_movements GROUP BY store_id)
SELECT s.store_id, s.store_name, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(o.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(o.returns, 0) AS BIGINT) AS returns,
       CAST(COALESCE(o.refunds, 0) AS DECIMAL(38,2)) AS refund_amount, CAST(COALESCE(m.net, 0) AS BIGINT) AS net_inventory_change
FROM stores s LEFT JOIN o ON s.store_id = o.store_id LEFT JOIN m ON s.store_id = m.store_id
"""


def product_scorecard(t: RetailTables) -> DataFrame:
    """One row per catalogue product, sold or not: units, revenue, cost, profit, returns, refunds, stock change."""
    sales = sales_per_product(t)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(money("revenue"), _zero_money())
    cost = money(units * F.col("unit_cost"))
    return (
        t.products.select("product_id", "product_name", "category", "unit_cost")
        .join(sales, "product_id", "left")
        .join(returns_per_product(t), "product_id", "left")
        .join(_net_per(t, "product_id"), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            units.alias("units"),
            revenue.alias("revenue"),
            cost.alias("cost"),
            money(revenue - cost).alias("profit"),
            F.coalesce(F.col("returns"), F.lit(0)).cast("bigint").alias("returns"),
            F.coalesce(money("refunds"), _zero_money()).alias("refund_amount"),
            F.coalesce(F.col("net_inventory_change"), F.lit(0)).cast("bigint").alias("net_inventory_change"),
        )
    )


PRODUCT_SCORECARD_SQL = f"""
WITH s AS (SELECT product_id, SUM(quantity) AS units, SUM(line_amount) AS revenue FROM order_items GROUP BY product_id),
r AS (
  SELECT i.product_id, COUNT(*) AS returns, SUM(r.refund_amount) AS refunds
  FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id GROUP BY i.product_id
), m AS (SELECT product_id, SUM({sql_signed()}) AS net FROM inventory_movements GROUP BY product_id),
b AS (
  SELECT p.product_id, p.product_name, p.category, CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
         CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(s.units, 0) * p.unit_cost AS DECIMAL(38,2)) AS cost,
         CAST(COALESCE(r.returns, 0) AS BIGINT) AS returns, CAST(COALESCE(r.refunds, 0) AS DECIMAL(38,2)) AS refund_amount,
         CAST(COALESCE(m.net, 0) AS BIGINT) AS net_inventory_change
  FROM products p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN r ON p.product_id = r.product_id
  LEFT JOIN m ON p.product_id = m.product_id
)
SELECT product_id, product_name, category, units, revenue, cost, CAST(revenue - cost AS DECIMAL(38,2)) AS profit,
       returns, refund_amount, net_inventory_change
FROM b
"""


def monthly_kpi_trend(t: RetailTables) -> DataFrame:
    """Orders, distinct buyers, revenue, discounts and refunds per order month.

    Refunds are booked to the month of their order, not of the return. The
    distinct buyer count comes from a first aggregation per (month, customer),
    which keeps the plan free of a distinct-aggregate expansion.
    """
    per = (
        order_measures(t, with_shipments=False)
        .withColumn("order_month", month_label("order_datetime"))
        .groupBy("order_month", "customer_id")
        .agg(
            count_rows().alias("orders"),
            F.sum("net_revenue").alias("revenue"),
            F.sum("total_discount").alias("discount"),
            F.sum("refunds").alias("refunds"),
        )
    )
    return per.groupBy("order_month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("customer_id").alias("buyers"),
        F.coalesce(money(F.sum("revenue")), _zero_money()).alias("revenue"),
        F.coalesce(money(F.sum("discount")), _zero_money()).alias("discount"),
        F.coalesce(money(F.sum("refunds")), _zero_money()).alias("refunds"),
    )


MONTHLY_KPI_TREND_SQL = """
WITH l AS (SELECT order_id, SUM(line_amount) AS net, SUM(discount) AS disc FROM order_items GROUP BY order_id),
r AS (
  SELECT i.order_id, SUM(r.refund_amount) AS refunds FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
  GROUP BY i.order_id
)
SELECT strftime(o.order_datetime, '%Y-%m') AS order_month, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS buyers,
       CAST(COALESCE(SUM(l.net), 0) AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(SUM(l.disc), 0) AS DECIMAL(38,2)) AS discount,
       CAST(COALESCE(SUM(r.refunds), 0) AS DECIMAL(38,2)) AS refunds
FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY order_month
"""


def segment_channel_revenue(t: RetailTables) -> DataFrame:
    """Orders, distinct buyers and revenue per (customer segment, sales channel) of known customers.

    Orders are reduced per (customer, channel) before the customer table is
    joined, so a heavy account arrives as a handful of rows.
    """
    per_customer = (
        order_totals(t)
        .groupBy("customer_id", "sales_channel")
        .agg(count_rows().alias("orders"), F.sum("net_revenue").alias("revenue"))
    )
    return (
        per_customer.join(t.customers.select("customer_id", "segment"), "customer_id", "inner")
        .groupBy("segment", "sales_channel")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count("customer_id").alias("buyers"),
            F.coalesce(money(F.sum("revenue")), _zero_money()).alias("revenue"),
        )
    )


SEGMENT_CHANNEL_REVENUE_SQL = """
WITH l AS (SELECT order_id, SUM(line_amount) AS net FROM order_items GROUP BY order_id)
SELECT c.segment, o.sales_channel, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS buyers,
       CAST(COALESCE(SUM(l.net), 0) AS DECIMAL(38,2)) AS revenue
FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN l ON o.order_id = l.order_id
GROUP BY c.segment, o.sales_channel
"""


def cohort_revenue_retention(t: RetailTables) -> DataFrame:
    """Revenue per first-order cohort and month, with cumulative revenue per cohort customer."""
    per_customer_month = (
        order_totals(t)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_label("order_datetime").alias("activity_month"), "net_revenue")
        .groupBy("customer_id", "activity_month")
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id")))
    )
    cells = per_customer_month.groupBy("cohort_month", "activity_month").agg(
        count_rows().alias("customers"), F.coalesce(money(F.sum("revenue")), _zero_money()).alias("revenue")
    )
    ordered = Window.partitionBy("cohort_month").orderBy("activity_month")
    running = F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cohort_size = F.first("customers").over(ordered)
    return cells.select(
        "cohort_month",
        "activity_month",
        "customers",
        "revenue",
        rounded_ratio(running, cohort_size).alias("cumulative_revenue_per_customer"),
    )


COHORT_REVENUE_RETENTION_SQL = f"""
WITH l AS (SELECT order_id, SUM(line_amount) AS net FROM order_items GROUP BY order_id),
f AS (
  SELECT customer_id, strftime(MIN(order_datetime), '%Y-%m') AS cohort_month
  FROM order_headers WHERE customer_id IS NOT NULL GROUP BY customer_id
), a AS (
  SELECT f.cohort_month, strftime(o.order_datetime, '%Y-%m') AS activity_month, COUNT(DISTINCT o.customer_id) AS customers,
         CAST(COALESCE(SUM(l.net), 0) AS DECIMAL(38,2)) AS revenue
  FROM order_headers o JOIN f ON o.customer_id = f.customer_id LEFT JOIN l ON o.order_id = l.order_id
  GROUP BY f.cohort_month, activity_month
)
SELECT cohort_month, activity_month, customers, revenue,
       {sql_ratio('SUM(revenue) OVER (PARTITION BY cohort_month ORDER BY activity_month)',
                  'FIRST_VALUE(customers) OVER (PARTITION BY cohort_month ORDER BY activity_month)')} AS cumulative_revenue_per_customer
FROM a
"""


def _hours(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / F.lit(3600.0 * 1e6)


def delivery_lead_times(t: RetailTables) -> DataFrame:
    """Average hours from order to first shipment and from first shipment to delivery, per channel.

    Shipments are reduced per order (earliest shipment, latest delivery)
    before they meet the headers; orphan shipments drop out. Negative gaps
    (shipments dated before the order) are kept.
    """
    per_order = shipments_per_order(t).join(
        t.order_headers.select("order_id", "order_datetime", "sales_channel"), "order_id", "inner"
    )
    return per_order.groupBy("sales_channel").agg(
        F.count("first_shipped_at").alias("shipped_orders"),
        F.avg(_hours("order_datetime", "first_shipped_at")).alias("avg_hours_to_ship"),
        F.count("last_delivered_at").alias("delivered_orders"),
        F.avg(_hours("first_shipped_at", "last_delivered_at")).alias("avg_hours_to_deliver"),
    )


DELIVERY_LEAD_TIMES_SQL = """
WITH s AS (SELECT order_id, MIN(shipped_at) AS fs, MAX(delivered_at) AS ld FROM shipments GROUP BY order_id),
j AS (SELECT o.sales_channel, o.order_datetime, s.fs, s.ld FROM s JOIN order_headers o ON s.order_id = o.order_id)
SELECT sales_channel, COUNT(fs) AS shipped_orders,
       AVG(date_diff('microsecond', order_datetime, fs) / 3600000000.0) AS avg_hours_to_ship,
       COUNT(ld) AS delivered_orders, AVG(date_diff('microsecond', fs, ld) / 3600000000.0) AS avg_hours_to_deliver
FROM j GROUP BY sales_channel
"""


def duplicate_movement_report(t: RetailTables) -> DataFrame:
    """Movement ids stored more than once, with their number of copies and whether the copies differ.

    Copies conflict when any other column differs, null equal to null; that is
    tested as "smallest row differs from largest row". Ids are counted first,
    so only the rows of repeated ids are compared, which needs a sort.
    """
    repeated = (
        t.inventory_movements.groupBy(F.col("movement_id").alias("repeated_id")).agg(count_rows().alias("copies")).where("copies >= 2")
    )
    other = F.struct("store_id", "product_id", "movement_datetime", "movement_type", "quantity_delta")
    rows = t.inventory_movements.join(repeated, F.col("movement_id").eqNullSafe(F.col("repeated_id")))
    per_id = rows.groupBy("movement_id", "copies").agg(F.min(other).alias("lo"), F.max(other).alias("hi"))
    return per_id.select(
        "movement_id", "copies", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")
    )


DUPLICATE_MOVEMENT_REPORT_SQL = """
SELECT movement_id, COUNT(*) AS copies,
       COUNT(DISTINCT (store_id, product_id, movement_datetime, movement_type, quantity_delta)) > 1 AS conflicting
FROM inventory_movements GROUP BY movement_id HAVING COUNT(*) >= 2
"""

"""Small hand-built retail tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import RetailTables


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def ts(day: str, time: str = "10:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {time}")


def tables(spark: SparkSession, **rows) -> RetailTables:
    """A bundle where each named table holds the given tuples and every other table is empty."""
    unknown = set(rows) - set(TABLE_NAMES)
    assert not unknown, unknown
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES}
    return RetailTables(**frames)


def header(order_id, customer_id=1, store_id=1, when="2024-01-10", status="paid", channel="web", payment="card"):
    return (order_id, customer_id, store_id, ts(when) if isinstance(when, str) else when, status, channel, payment)


def line(item_id, order_id, product_id=1, quantity=1, unit_price=100, discount=0, line_amount=None):
    amount = D(unit_price) * quantity - D(discount) if line_amount is None else D(line_amount)
    return (item_id, order_id, product_id, quantity, D(unit_price), D(discount), amount)


def product(product_id, name="P", category="C", brand="B", unit_price=100, unit_cost=50, active=True):
    return (product_id, name, category, brand, D(unit_price), D(unit_cost), active)


def store(store_id, name="S", city="X", opened="2020-01-01"):
    return (store_id, name, city, dt.date.fromisoformat(opened))


def ret(return_id, item_id, quantity=1, refund=10, reason="damaged"):
    return (return_id, item_id, quantity, D(refund), reason)


def move(movement_id, mtype, delta, store_id=1, product_id=1, when="2024-01-10"):
    return (movement_id, store_id, product_id, ts(when), mtype, delta)

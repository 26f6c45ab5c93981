"""Reports over small tables made up here, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from shoplens.operators import approx
from shoplens.sources.tables import RetailTables, csv_ingest
from tests.builders import header, line, move, product, ret, store, tables

T0 = dt.datetime(2024, 1, 5, 10, 11, 12)


def shop(spark):
    headers = [(1, 7, 1, T0, "paid", "web", "card"), (2, 7, 2, T0, "paid", "store", "card"), (3, 8, 1, T0, "paid", "web", "card"), (4, 8, 1, T0, "paid", "web", "card")]
    items = [(101, 1, 5, 2, "10.00", "1.00", "19.00"), (102, 1, 6, 1, "5.00", "0.00", "5.00"), (201, 2, 5, 1, "10.00", "0.00", "10.00"), (301, 3, None, 1, "3.00", None, "3.00")]
    return RetailTables(
        order_headers=spark.createDataFrame(headers, "order_id bigint, customer_id bigint, store_id bigint, order_datetime timestamp_ntz, status string, sales_channel string, payment_method string"),
        order_items=spark.createDataFrame(
            [(*r[:4], *(x and D(x) for x in r[4:])) for r in items],
            "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), discount decimal(12,2), line_amount decimal(12,2)",
        ),
        stores=spark.createDataFrame([(1, "North", "A", T0.date()), (2, "South", "B", T0.date())], "store_id bigint, store_name string, city string, opened_at date"),
        products=spark.createDataFrame(
            [(5, None, "c", "b", D("10.00"), D("4.00"), True), (6, "Pen", "c", "b", D("5.00"), D("1.00"), True)],
            "product_id bigint, product_name string, category string, brand string, unit_price decimal(12,2), unit_cost decimal(12,2), active boolean",
        ),
        item_returns=spark.createDataFrame([(1, 101, 1, D("9.00"), "x"), (2, 102, 1, D("5.00"), "x")], "return_id bigint, order_item_id bigint, quantity_returned int, refund_amount decimal(12,2), reason string"),
    )


def test_every_quantile_has_its_column(spark):
    got = approx.approx_order_value_quantiles(shop(spark), (0.1, 0.2, 0.5, 0.999))
    assert got.columns == ["sales_channel", "orders", "p10", "p20", "p50", "p99_9"]


def test_csv_with_quotes_and_both_time_spellings(spark, tmp_path):
    (tmp_path / "p.csv").write_text('product_id,product_name,category,brand,unit_price,unit_cost,active\n1,"24"" Monitor, black",c,,10.00,,True\n')
    row = csv_ingest(spark, str(tmp_path / "p.csv"), "products").first()
    assert row.product_name == '24" Monitor, black' and row.brand is None and row.unit_cost is None and row.active
    head = "order_id,customer_id,store_id,order_datetime,status,sales_channel,payment_method\n"
    (tmp_path / "o.csv").write_text(head + "1,2,3,2024-01-05T10:11:12,a,b,c\n2,2,3,2024-01-05 10:11:12.5,a,b,c\n")
    times = [r.order_datetime for r in csv_ingest(spark, str(tmp_path / "o.csv"), "order_headers").collect()]
    assert times == [T0, T0.replace(microsecond=500000)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def small_chain(spark):
    """Two stores called North, one without a name; two lines of product 1, one of them returned twice."""
    return tables(
        spark,
        stores=[store(1, "North"), store(2, "South"), store(3, None), store(4, "North")],
        products=[product(1, "Pen", unit_cost=4), product(2, None, unit_cost=1), product(3, "Ink", unit_cost=2)],
        order_headers=[header(1, store_id=1), header(2, store_id=4), header(3, store_id=2), header(4, store_id=3), header(5, store_id=None), header(6, store_id=1)],
        order_items=[line(11, 1, 1, 2, 10), line(12, 1, 2, 1, 5), line(21, 2, 1, 1, 10), line(31, 3, 3, 4, 3, 2), line(41, 4, 2, 1, 5), line(51, 5, 3, 1, 3), line(99, 9, 3, 1, 3)],
        item_returns=[ret(1, 11, refund=8), ret(2, 11, refund=2), ret(3, 12, refund=5), ret(4, 41, refund=5), ret(5, 77, refund=1), ret(6, 31, refund=None)],
        inventory_movements=[
            move(1, "inbound", 10, 1, 1, "2024-01-10"),
            move(2, "sale", 3, 1, 1, "2024-01-10"),
            move(3, "sale", 2, 1, 1, "2024-01-12"),
            move(3, "sale", 2, 1, 1, "2024-01-12"),
            move(4, None, 1, 2, 3, "2024-01-11"),
            move(5, "return", 1, 9, 1, "2024-01-11"),
        ],
    )

"""Comma-separated files with odd values, all made up here."""

from decimal import Decimal as D

import pytest

from shoplens.plans.load import load_retail_csv
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import csv_ingest


def write_csv(path, rows):
    """Rows as text; None stands for a field without quotes and without text."""
    with open(path, "w", encoding="utf-8", newline="") as out:
        for row in rows:
            out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set(',"\r\n') else v for v in row) + "\n")


def test_csv_load_keeps_every_value(spark, tmp_path):
    odd = ["", " padded ", "\ttab", 'say "hi", twice', "two\nlines", "carriage\r\nreturn", "é日本😀", None, "null", "\\", "\\\"", "'", "#x", '"', '""', "a\n\nb"]
    names = {name: [f.name for f in SCHEMAS[name]] for name in TABLE_NAMES}
    lines = {name: [names[name]] for name in TABLE_NAMES}
    lines["customers"] += [[str(i), v] for i, v in enumerate(odd)] + [["1", ""]]
    lines["products"] += [["1", "a", "b", "c", "1.5", None, "TRUE"], ["2", "a", "b", "c", "-.25", "3.100", "false"], ["3", "a", "b", "c", "7", "0", None]]
    lines["order_headers"] += [["1", None, "3", t, "s", None, "p"] for t in ("2024-02-29T10:11:12", "2024-02-29 10:11:12.000001", None)]
    for name in TABLE_NAMES:
        write_csv(tmp_path / f"{name}.csv", lines[name])
    report = {tuple(r[:3]): tuple(r[3:]) for r in load_retail_csv(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert len(report) == sum(map(len, names.values()))
    assert report["customers", "segment", "string"] == (17, 1) and report["order_headers", "order_datetime", "timestamp_ntz"] == (3, 1) and report["stores", "opened_at", "date"] == (0, 0)
    read = {name: [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / name)).collect()] for name in ("customers", "products", "order_headers")}
    assert sorted(read["customers"], key=str) == sorted([*enumerate(odd), (1, "")], key=str)
    assert sorted(r[4:] for r in read["products"]) == [(D("-0.25"), D("3.10"), False), (D("1.50"), None, True), (D("7.00"), D("0.00"), None)]
    assert [r[3].microsecond for r in read["order_headers"] if r[3]] == [0, 1]
    load_retail_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "customers")).count() == 17


@pytest.mark.parametrize("row", [["x", "a"], ["1.5", "a"], ["", "a"], ["99999999999999999999", "a"], ["1"], ["1", "a", "b"]])
def test_csv_load_fails_on_a_value_that_does_not_fit(spark, tmp_path, row):
    write_csv(tmp_path / "customers.csv", [["customer_id", "segment"], row])
    with pytest.raises(Exception):
        csv_ingest(spark, str(tmp_path / "customers.csv"), "customers", multi_line=True).collect()


@pytest.mark.parametrize("value", ["1.234", "99999999999.00", "1e3"])
def test_csv_money_is_never_rounded(spark, tmp_path, value):
    write_csv(tmp_path / "r.csv", [[f.name for f in SCHEMAS["item_returns"]], ["1", "1", "1", value, "r"]])
    with pytest.raises(Exception, match="refund_amount"):
        csv_ingest(spark, str(tmp_path / "r.csv"), "item_returns").collect()

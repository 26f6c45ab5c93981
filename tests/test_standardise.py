from collections import Counter, defaultdict

import duckdb

from shoplens.plans import models
from shoplens.plans.standardise import standardise_retail_tables
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import read_table
from tests.conftest import data_dir


def one_spelling(rows, fields):
    """Rows with one spelling per value, and (column, old, new) with its number of rows."""
    changes, new = Counter(), [list(r) for r in rows]
    for k, field in enumerate(fields):
        if field.dataType.simpleString() == "string":
            forms = defaultdict(Counter)
            for r in rows:
                if r[k] is not None:
                    form = r[k].strip(" \t\n\r")
                    forms[form.lower()][form] += 1
            for r, out in zip(rows, new, strict=True):
                if r[k] is not None:
                    own = forms[r[k].strip(" \t\n\r").lower()]
                    out[k] = min(own, key=lambda f: (-own[f], f))
                    changes[field.name, r[k], out[k]] += out[k] != r[k]
    return {tuple(r) for r in new}, +changes


def test_values_get_their_commonest_spelling_and_a_second_run_changes_nothing(spark, tmp_path):
    odd = ["Blue", "blue ", "\tBLUE", "blue", "", "  ", None, "Éa", "éa", "a  b", "a b", "x\n", "Blue", "blue"]
    source, first = tmp_path / "in", tmp_path / "out"
    rows = {name: [tuple(r) for r in read_table(spark, data_dir("odd"), name).collect()] for name in TABLE_NAMES}
    rows["customers"] += [(i % 3, v) for i, v in enumerate(odd * 2)]
    for name in TABLE_NAMES:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(str(source / f"{name}.parquet"))
    found = standardise_retail_tables(spark, str(source), str(first)).collect()
    got = defaultdict(dict)
    for r in found:
        got[r.table_name][r.column_name, r.old_value, r.new_value] = r.rows_changed
    for name in TABLE_NAMES:
        kept, changes = one_spelling(rows[name], SCHEMAS[name])
        written = [tuple(r) for r in spark.read.parquet(str(first / name)).collect()]
        assert got[name] == changes and set(written) == kept and len(written) == len(kept), name
        spark.read.parquet(str(first / name)).write.parquet(str(tmp_path / "again" / f"{name}.parquet"))
    assert got["customers"]["segment", "\tBLUE", "blue"] == 2
    assert standardise_retail_tables(spark, str(tmp_path / "again"), str(tmp_path / "second")).collect() == []


def test_spend_forecast_beats_the_average_so_far(spark, tmp_path):
    root = data_dir("sf0.1")
    models.customer_spend_forecast(spark, root, str(tmp_path))
    row = duckdb.sql(f"""
        WITH lines AS (SELECT customer_id, order_datetime < TIMESTAMP '2025-07-01' AS before, line_amount FROM '{root}/order_headers.parquet' LEFT JOIN '{root}/order_items.parquet' USING (order_id)
          SEMI JOIN '{root}/customers.parquet' USING (customer_id) WHERE customer_id <> 1000),
        people AS (SELECT customer_id, coalesce(sum(line_amount) FILTER (before), 0)::DOUBLE AS past, coalesce(sum(line_amount) FILTER (NOT before), 0)::DOUBLE AS next FROM lines GROUP BY 1 HAVING bool_or(before))
        SELECT sum((forecast_spend - next) ** 2) / sum((past * 184 / 912 - next) ** 2), min(forecast_spend), count(*), count(forecast_spend), (SELECT count(*) FROM '{tmp_path}/spend/*.parquet')
        FROM people LEFT JOIN '{tmp_path}/spend/*.parquet' USING (customer_id)""").fetchall()[0]
    assert row[0] <= 0.92 and row[1] >= 0 and row[2] == row[3] == row[4] > 2000

"""How stock moved over time: what was known at a sale, and how long receipts stayed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import signed_delta
from shoplens.functions.running import with_running
from shoplens.sources.tables import RetailTables

_PAIR = ["store_id", "product_id"]
#: How movements of a pair follow each other.
_BY_TIME = (_PAIR, "day", ["at", "movement_id"])
#: Units whose turnover one task follows at a time.
UNITS_PER_BUCKET = 20_000
_MICROS_PER_DAY = 86_400_000_000
#: Stores an intermediate table under a name and returns it as stored.
Keep = Callable[[str, DataFrame], DataFrame]


def _recomputed(_name: str, df: DataFrame) -> DataFrame:
    return df


def microseconds(moment: str) -> Column:
    """Microseconds from 1970 to a timestamp without zone, whatever the session's time zone."""
    second = F.expr(f"extract(SECOND FROM {moment})") * 1_000_000
    days = F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * _MICROS_PER_DAY + (F.hour(moment) * 60 + F.minute(moment)).cast("bigint") * 60_000_000 + second.cast("bigint")


def stock_change_at_sale(t: RetailTables) -> DataFrame:
    """Beside each line of a known order, the net stock change of its product in its store before the order.

    ``net_quantity_change`` sums the movements dated strictly before the order,
    repeated rows included (0 if there are none), and ``last_movement_at`` is the
    latest of them. Lines without a store or product have no movements.
    """
    lines = t.order_items.select("order_item_id", "order_id", "product_id", "quantity").join(
        t.order_headers.select("order_id", "store_id", "order_datetime"), "order_id"
    )
    lines = lines.select(*_PAIR, F.col("order_datetime").alias("at"), F.struct("order_item_id", "quantity").alias("line"))
    placed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    moves = t.inventory_movements.select(
        *_PAIR, F.col("movement_datetime").alias("at"), F.lit(None).cast(lines.schema["line"].dataType).alias("line"), signed_delta().alias("signed"), F.col("movement_datetime").alias("moved_at")
    )
    # At the same instant the order comes first, so that the movement doesn't count.
    events = lines.where(placed).unionByName(moves, allowMissingColumns=True).withColumn("day", F.to_date("at")).withColumn("second_to_orders", F.col("line").isNull())
    known = with_running(events, _PAIR, "day", ["at", "second_to_orders"], {"net": ("sum", "signed"), "last": ("max", "moved_at")}).where(F.col("line").isNotNull())
    known = known.select(*_PAIR, "at", "line", "net", "last").unionByName(lines.where(~placed), allowMissingColumns=True)
    return known.select(
        "line.order_item_id",
        *_PAIR,
        F.col("at").alias("order_datetime"),
        "line.quantity",
        F.coalesce("net", F.lit(0)).cast("bigint").alias("net_quantity_change"),
        F.col("last").alias("last_movement_at"),
    )


def with_known_stock(moves: DataFrame, keep: Keep = _recomputed) -> DataFrame:
    """Movements (movement_id, store_id, product_id, at, signed), each id once, with known stock around them.

    ``stock_before`` and ``stock`` start at 0 and never fall below it: units
    beyond come from an unknown opening stock. ``all_in`` counts all units
    received so far. ``day`` is the date of the movement.
    """
    moves = moves.dropDuplicates(["movement_id"]).withColumn("day", F.to_date("at")).withColumn("into", F.greatest("signed", F.lit(0)))
    moves = keep("balances", with_running(keep("movements", moves), *_BY_TIME, {"net": ("sum", "signed"), "all_in": ("sum", "into")}))
    moves = with_running(moves, *_BY_TIME, {"low": ("min", "net")}, before=True)
    # The lowest balance so far, if negative, is what came from the opening stock.
    before = F.col("net") - F.col("signed") - F.least(F.lit(0), "low")
    return moves.select("*", before.alias("stock_before"), (F.col("net") - F.least(F.lit(0), "low", "net")).alias("stock")).drop("net", "low")


def sell_outs(moves: DataFrame) -> DataFrame:
    """When known stock of a pair went from above 0 to 0, and when it next rose again: store_id, product_id, sold_out_at, restocked_at."""
    known = with_known_stock(moves)
    turns = known.where((F.col("stock_before") > 0) != (F.col("stock") > 0)).withColumn("restocked", F.when(F.col("stock") > 0, F.col("at")))
    turns = with_running(turns, *_BY_TIME, {}, later={"restocked_at": ("min", "restocked")})
    return turns.where("stock = 0").select(*_PAIR, F.col("at").alias("sold_out_at"), "restocked_at")


def stock_age_report(t: RetailTables, keep: Keep = _recomputed) -> DataFrame:
    """For each receipt of stock: units left and how long those taken out had stayed, first in, first out.

    Copies of a movement id are one movement. Units taken out when a store has
    none left come from unknown opening stock and match no receipt. Receipts and
    outflows are both numbered through by unit; unit number u in is unit number u
    out, so no receipt has to be compared with any outflow. Each step reads the
    one before several times; ``keep`` can store them, so that none is repeated.
    """
    moves = with_known_stock(t.inventory_movements.select("movement_id", *_PAIR, F.col("movement_datetime").alias("at"), signed_delta().alias("signed")), keep)
    moves = moves.withColumn("matched", F.greatest(F.col("stock_before") - F.col("stock"), F.lit(0))).where("into > 0 OR matched > 0").withColumn("moment", microseconds("at"))
    # A row either brings units in or takes them out. A receipt has an edge before its first unit and one after its last. Any other row is an outflow, at the number of its last unit.
    edges = F.when(F.col("into") > 0, F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(None).cast("int")))
    moves = moves.select("*", F.explode(edges).alias("side")).withColumn("is_edge", F.col("side").isNotNull())
    unit = F.when(F.col("side") == -1, F.col("all_in") - F.col("into")).when(F.col("side") == 1, F.col("all_in")).otherwise(F.col("all_in") - F.col("stock"))
    # The moments at which units left, to be added up unit by unit. They need more than 64 bits.
    spent = F.col("matched").cast("decimal(18,0)") * F.col("moment").cast("decimal(20,0)")
    receipt = F.when(F.col("is_edge"), F.struct("movement_id", "at", "into", "moment")).alias("receipt")
    outflow = (F.when(~F.col("is_edge"), c).alias(name) for name, c in {"gone": F.col("unit"), "spent": spent, "next": F.col("moment")}.items())
    events = moves.withColumn("unit", unit).select(*_PAIR, "unit", "side", "is_edge", F.floor(F.col("unit") / UNITS_PER_BUCKET).alias("stretch"), receipt, *outflow)
    by_unit = (_PAIR, "stretch", ["unit", "is_edge"])
    events = with_running(keep("events", events), *by_unit, {"gone_before": ("max", "gone"), "total_before": ("sum", "spent")}, later={"next_left": ("min", "next")}).where("is_edge")
    # Up to an edge, units left at known moments; past the last outflow nothing more did.
    gone = F.coalesce("gone_before", F.lit(0))
    reached = F.when(F.col("next_left").isNull(), gone).otherwise(F.col("unit"))
    total = F.coalesce(F.col("total_before"), F.lit(0)) + F.coalesce((reached - gone).cast("decimal(18,0)") * F.col("next_left").cast("decimal(20,0)"), F.lit(0))
    taken = events.groupBy("receipt.movement_id", *_PAIR, "receipt.at", "receipt.into", "receipt.moment").agg(F.sum(reached * F.col("side")).alias("taken"), F.sum(total * F.col("side")).alias("total"))
    held = (F.col("total") - F.col("taken").cast("decimal(18,0)") * F.col("moment").cast("decimal(20,0)")).cast("double") / F.col("taken") / _MICROS_PER_DAY
    return taken.select(
        "movement_id",
        *_PAIR,
        F.col("at").alias("received_at"),
        F.col("into").cast("bigint").alias("units_in"),
        (F.col("into") - F.col("taken")).cast("bigint").alias("units_left"),
        F.when(F.col("taken") > 0, held).alias("mean_days_held"),
    )

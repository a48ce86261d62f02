"""Pairing order lines with their order inside a stream, with state that expires.

Per order id the stream keeps the newest order image and the newest image of each
line.  Both are dropped once the feed's clock has passed their last arrival by the
join tolerance, so the state holds only orders whose lines may still come.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..functions.text import is_datetime_text
from ..sources.changes import field, routed_rows

#: How far one part of the feed may be behind the others, in seconds, before its records come too late.
FEED_LAG_S = 7200
ORDER = ["order_status", "create_time", "user_id"]
LINE = ["sku_id", "sku_name", "order_price"]
ORDER_STATE = "until long, o_seq long, o_pos int, o_at long, " + ", ".join(f"{c} string" for c in ORDER)
LINE_STATE = "l_seq long, l_pos int, l_at long, " + ", ".join(f"{c} string" for c in LINE)
PAIRS = f"order_id string, order_detail_id string, {LINE_STATE}, {ORDER_STATE.removeprefix('until long, ')}"
NO_LINE, NO_ORDER = (None,) * (3 + len(LINE)), (None,) * (3 + len(ORDER))
NAMES = [c.split()[0] for c in PAIRS.split(", ")]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def order_and_line_images(changes: DataFrame) -> DataFrame:
    """Usable order and order-line images of the feed in one pass, by ``order_id``; ``order_detail_id`` is null for orders."""
    is_order, filled = F.col("topic") == "order", lambda c: F.coalesce(F.col(c) != "", F.lit(False))
    rows = routed_rows(changes.where(F.col("table_name").isin("order_info", "order_detail")), dedupe=False)
    images = rows.select("arrival", F.unix_micros("arrival").alias("at"), "seq", "row_index", "topic",
                         F.when(is_order, field("id")).otherwise(field("order_id")).alias("order_id"), F.when(~is_order, field("id")).alias("order_detail_id"),
                         *[field(c).alias(c) for c in (*ORDER, *LINE)])
    return images.where(filled("order_id") & F.when(is_order, is_datetime_text("create_time")).otherwise(filled("order_detail_id"))).drop("topic")


class OrderLines(StatefulProcessor):
    """Emits every line image with the newest image of its order, and again when that order is replaced.

    A line without an order within the tolerance is emitted without one, so that it
    replaces an older image of the line.  A new order image also gives a row of its
    own, without a line.
    """

    def __init__(self, tolerance_s: int):
        self.tolerance = tolerance_s * 1_000_000

    def init(self, handle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", ORDER_STATE)
        self.lines = handle.getMapState("lines", "order_detail_id string", LINE_STATE)

    def _row(self, order_id: str, line_id: str | None, line: tuple, order: tuple) -> Row:
        near = line_id is None or order[2] is not None and abs(order[2] - line[2]) <= self.tolerance
        return Row(**dict(zip(NAMES, (order_id, line_id, *line, *(order if near else (*order[:2], *NO_ORDER[2:]))))))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self.order.get()
        until, order = (held[0], tuple(held[1:])) if held else (0, NO_ORDER)
        newest, replaced = {}, False
        for r in rows:
            until = max(until, (r.at + self.tolerance) // 1000 + 1)
            version = (r.seq, r.row_index)
            if r.order_detail_id is None:
                if order[0] is None or version > order[:2]:
                    order, replaced = (*version, r.at, *(r[c] for c in ORDER)), True
            elif r.order_detail_id not in newest or version > newest[r.order_detail_id][:2]:
                newest[r.order_detail_id] = (*version, r.at, *(r[c] for c in LINE))
        if held:
            for line_id in list(newest):
                known = self.lines.getValue((line_id,)) if self.lines.containsKey((line_id,)) else None
                if known and tuple(known[:2]) >= newest[line_id][:2]:
                    del newest[line_id]
        for line_id, line in newest.items():
            self.lines.updateValue((line_id,), line)
            yield self._row(key[0], line_id, line, order)
        if replaced:
            yield self._row(key[0], None, NO_LINE, order)
            if held:
                for (line_id,), line in self.lines.iterator():
                    if line_id not in newest:
                        yield self._row(key[0], line_id, tuple(line), order)
        self.order.update((until, *order))
        if not held or until > held[0]:
            self.handle.registerTimer(until)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        held = self.order.get()
        if held and held[0] <= expiredTimerInfo.getExpiryTimeInMs():  # nothing came after the timer was set
            self.order.clear()
            self.lines.clear()
        return iter(())

    def close(self) -> None:
        pass


def pair_order_lines(changes: DataFrame, tolerance_s: int, lag_s: int = FEED_LAG_S) -> DataFrame:
    """The stream of line images with their orders (see ``OrderLines``) of a streamed change feed."""
    images = order_and_line_images(changes).withWatermark("arrival", f"{lag_s} seconds")
    return images.groupBy("order_id").transformWithState(OrderLines(tolerance_s), PAIRS, "Append", "EventTime")


@contextmanager
def timed_state(spark: SparkSession):
    """Queries started inside use the state store that has timers and maps."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)

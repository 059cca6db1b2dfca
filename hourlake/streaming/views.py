"""Materialized views maintained incrementally from a stream of typed actions.

Start a view with ``follow(actions_df)`` and query it at any time with ``read()``. There is no
watermark: arbitrarily late rows still update their aggregates, so results are independent of
arrival order and batch boundaries. Rows are partially aggregated in each task before reaching the
state store, so a skewed user or session key does not overload a single task.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourlake.functions.actions import (
    action_time,
    has_time,
    has_user,
    in_session_timeline,
    is_click,
    is_order,
)
from hourlake.functions.basics import integer_divide
from hourlake.functions.clock import DAY_MS, MINUTE_MS, period_start
from hourlake.operators.enrich import with_lookups
from hourlake.operators.etl import to_lake_rows
from hourlake.schemas import BIGINT, INT, STRING, build_schema
from hourlake.sinks.keyed import KeyedTable
from hourlake.streaming.runner import EVERY_MINUTE, Batch, Trigger, for_each_batch

_KEY_BUCKETS = 16


class StatefulView(ABC):
    """A streaming aggregation whose changed keys are upserted into a table after each batch."""

    schema: StructType
    keys: tuple[str, ...]
    # Key column used to partition the table by day. If unset, rows are hash-partitioned by key.
    time_key: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, self.schema, self.keys, self._part())

    def follow(
        self, actions_df: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the streaming query that updates the view."""
        state_df = self._state(to_lake_rows(actions_df))
        return for_each_batch(
            state_df, self._store, self.table.checkpoint, trigger, "update"
        )

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""
        return self.table.read()

    @abstractmethod
    def _state(self, actions_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over lake rows."""

    def _rows(self, updated_state_df: DataFrame) -> DataFrame:
        """Convert the updated aggregation state into the table rows to upsert."""
        return updated_state_df

    def _part(self) -> Column:
        if self.time_key:
            return integer_divide(F.col(self.time_key), DAY_MS)
        return F.pmod(F.xxhash64(*self.keys), F.lit(_KEY_BUCKETS))

    def _store(self, batch: Batch) -> None:
        if self.table.has_version(batch.number):
            # The batch is already in the table, but Spark only commits state if its rows are consumed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self._rows(batch.rows), batch.number)


class UserStates(StatefulView):
    """Per-user action count, first and last event time, and latest session, page and city."""

    schema = build_schema(
        user_id=INT,
        row_count=BIGINT,
        first_time_ms=BIGINT,
        last_time_ms=BIGINT,
        last_session_id=STRING,
        last_page_id=INT,
        last_city_id=INT,
    )
    keys = ("user_id",)

    def _state(self, actions_df: DataFrame) -> DataFrame:
        ordering_struct = F.struct(
            action_time().alias("last_time_ms"),
            *(
                F.col(name).alias(f"last_{name}")
                for name in ("page_id", "city_id", "session_id")
            ),
        )
        return (
            actions_df.filter(has_user() & has_time())
            .groupBy("user_id")
            .agg(
                F.count("*").alias("row_count"),
                F.min(action_time()).alias("first_time_ms"),
                F.max(ordering_struct).alias("latest"),
            )
            .select("*", "latest.*")
        )


class AreaClicks(StatefulView):
    """Product click counts by area and seller type over a sliding window."""

    schema = build_schema(
        window_start_ms=BIGINT, area=STRING, seller_type=STRING, click_count=BIGINT
    )
    keys = ("window_start_ms", "area", "seller_type")
    time_key = "window_start_ms"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cities: DataFrame,
        products: DataFrame,
        step_ms: int = 15 * MINUTE_MS,
        steps_per_window: int = 4,
    ):
        super().__init__(spark, root)
        self.cities, self.products = cities, products
        self.step_ms = step_ms
        self.steps_per_window = steps_per_window

    def _state(self, actions_df: DataFrame) -> DataFrame:
        # Use plain arithmetic because bad timestamps can exceed the range ``window()`` supports.
        latest_start = period_start(action_time(), self.step_ms)
        window_starts = (
            latest_start - offset * self.step_ms
            for offset in range(self.steps_per_window)
        )
        return (
            with_lookups(
                actions_df.filter(is_click() & has_time()), self.cities, self.products
            )
            .withColumn("window_start_ms", F.explode(F.array(*window_starts)))
            .groupBy(*self.keys)
            .agg(F.count("*").alias("click_count"))
        )


class UserVisits(StatefulView):
    """User actions sessionized into visits, split at inactivity gaps longer than ``pause_ms``.

    Events are grouped into time buckets of that length, so a visit cannot split within a bucket.
    The stream keeps one row per user and bucket, and adjacent buckets are merged on read. A late
    action therefore updates a single row, even when it merges two visits.
    """

    schema = build_schema(
        user_id=INT,
        slot_ms=BIGINT,
        start_ms=BIGINT,
        end_ms=BIGINT,
        row_count=BIGINT,
        order_count=BIGINT,
    )
    keys = ("user_id", "slot_ms")
    time_key = "slot_ms"

    def __init__(self, spark: SparkSession, root: str, pause_ms: int = 30 * MINUTE_MS):
        super().__init__(spark, root)
        self.pause_ms = pause_ms

    def read(self) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot_ms")
        gap_ms = F.col("start_ms") - F.lag("end_ms").over(user_window)
        return (
            self.table.read()
            .withColumn("after_pause", gap_ms > self.pause_ms)
            .withColumn("visit", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                F.sum("row_count").alias("row_count"),
                F.sum("order_count").alias("order_count"),
            )
            .drop("visit")
        )

    def _state(self, actions_df: DataFrame) -> DataFrame:
        return (
            actions_df.filter(has_user() & has_time())
            .groupBy(
                "user_id", period_start(action_time(), self.pause_ms).alias("slot_ms")
            )
            .agg(
                F.min(action_time()).alias("start_ms"),
                F.max(action_time()).alias("end_ms"),
                F.count("*").alias("row_count"),
                F.count_if(is_order()).alias("order_count"),
            )
        )


class OrderPayments(StatefulView):
    """Each order with the time of its first payment within ``deadline_ms``, or null if unpaid.

    Payments are matched to orders on session and exact product ID list. A payment may arrive before
    its order and may match multiple orders. State is keyed by time buckets of ``deadline_ms``. Each
    bucket stores the millisecond offsets of its own orders and payments and of the next bucket's
    first payment. That is enough to match its orders, and the deadline bounds the state per bucket
    regardless of session activity.
    """

    schema = build_schema(
        session_id=STRING,
        order_time_ms=BIGINT,
        order_product_ids=STRING,
        pay_time_ms=BIGINT,
    )
    keys = ("session_id", "order_time_ms", "order_product_ids")
    time_key = "order_time_ms"
    _slot = ("session_id", "id_list", "slot_ms")

    def __init__(
        self, spark: SparkSession, root: str, deadline_ms: int = 30 * MINUTE_MS
    ):
        super().__init__(spark, root)
        self.deadline_ms = deadline_ms

    def _state(self, actions_df: DataFrame) -> DataFrame:
        product_id_cols = [
            F.col("order_product_ids").alias("order"),
            F.col("pay_product_ids").alias("payment"),
            F.col("pay_product_ids").alias("next_payment"),
        ]
        role = F.col("role")
        event_bucket = period_start(action_time(), self.deadline_ms)
        bucket_start = F.when(
            role == "next_payment", event_bucket - self.deadline_ms
        ).otherwise(event_bucket)
        offset_ms = (action_time() - bucket_start).cast("int")
        return (
            actions_df.filter(in_session_timeline())
            .unpivot(
                ["session_id", "action_time_ms"], product_id_cols, "role", "id_list"
            )
            .filter(F.col("id_list").isNotNull())
            .groupBy("session_id", "id_list", bucket_start.alias("slot_ms"))
            .agg(
                F.collect_set(F.when(role == "order", offset_ms)).alias("orders"),
                F.collect_set(F.when(role == "payment", offset_ms)).alias("payments"),
                F.min(F.when(role == "next_payment", offset_ms)).alias("next_payment"),
            )
        )

    def _rows(self, updated_state_df: DataFrame) -> DataFrame:
        offset_ms = F.col("at")
        pay_offset_ms = F.col("paid_at")
        bucket_start = F.col("slot_ms")
        lookahead_window = Window.partitionBy(*self._slot).orderBy(offset_ms.desc())
        next_payment = F.min(F.when(F.col("kind") == "payments", offset_ms)).over(
            lookahead_window
        )
        return (
            updated_state_df.filter(F.size("orders") > 0)
            .withColumn(
                "payments",
                F.concat("payments", F.array_compact(F.array("next_payment"))),
            )
            .unpivot(list(self._slot), ["orders", "payments"], "kind", "moments")
            .select(*self._slot, "kind", F.explode("moments").alias("at"))
            .withColumn("paid_at", next_payment)
            .filter(F.col("kind") == "orders")
            .select(
                "session_id",
                (bucket_start + offset_ms).alias("order_time_ms"),
                F.col("id_list").alias("order_product_ids"),
                F.when(
                    pay_offset_ms - offset_ms <= self.deadline_ms,
                    bucket_start + pay_offset_ms,
                ).alias("pay_time_ms"),
            )
        )

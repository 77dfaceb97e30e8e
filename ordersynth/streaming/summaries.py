"""Streaming jobs that incrementally merge each micro-batch's aggregates into a summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ordersynth.config import FAILED, PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import day_of, start_of
from ordersynth.functions.values import any_of, holds, is_finite, fill_unknown
from ordersynth.operators.versions import get_latest_versions
from ordersynth.plans.subscriptions import expand_recurring_orders
from ordersynth.sources.merged_table import MergedTable
from ordersynth.sources.orders import is_late
from ordersynth.streaming.history import DeduplicatingSink, build_id_range_filter
from ordersynth.streaming.job import StreamJob


class RecurrenceSchedule(StreamJob):
    """Aggregate the scheduled repeats and units of paid recurring orders by product and week."""

    _SCHEMA = "product_id string, week_start date, repeats long, units long, first_due timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, config: ShopConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder)
        self._config = config
        self._table = MergedTable(
            spark, str(self.folder / "schedule"), self._SCHEMA, self._merge
        )

    def result(self) -> DataFrame:
        """Return one row per product and week with scheduled repeats."""
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        paid_orders = stream.filter(
            (col("payment_txn_success") == PAID) & isnotnull("product_id")
        )
        repeat_orders = expand_recurring_orders(paid_orders, self._config).filter(
            col("occurrence") > 0
        )
        schedule = repeat_orders.select(
            "product_id",
            start_of("week", "datetime").alias("week_start"),
            lit(1).alias("repeats"),
            col("qty").alias("units"),
            col("datetime").alias("first_due"),
        )
        return schedule.writeStream.foreachBatch(self._table.apply)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("product_id", "week_start")
        return grouped.agg(
            *_sums(["repeats", "units"]), F.min("first_due").alias("first_due")
        )


class PaymentFailureWatch(StreamJob):
    """Track failure rates by payment method over multi-day sliding windows starting each midnight.

    Duplicate deliveries count once. Late deliveries are counted separately and never raise an alert.
    """

    _SCHEMA = (
        "window_start timestamp_ntz, payment_type string,"
        " attempts long, failures long, late_deliveries long"
    )
    _COUNTS = ("attempts", "failures", "late_deliveries")

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7) -> None:
        super().__init__(spark, folder)
        self._window_days = window_days
        self._table = MergedTable(
            spark, str(self.folder / "windows"), self._SCHEMA, self._merge
        )

    def result(self, alert_rate: float = 0.4, min_attempts: int = 20) -> DataFrame:
        """Return the windows, with ``alert`` set where both thresholds are reached."""
        rate = try_divide("failures", "attempts")
        alert = holds((col("attempts") >= min_attempts) & (rate >= alert_rate))
        return self._table.read().withColumns({"failure_rate": rate, "alert": alert})

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = stream.select(
            "order_id",
            "received_at",
            day_of("datetime").cast("timestamp_ntz").alias("_day"),
            fill_unknown("payment_type").alias("payment_type"),
            (col("payment_txn_success") == FAILED).alias("_failed"),
            is_late().alias("_late"),
        )
        version = col("received_at").cast("string")
        sink = DeduplicatingSink(
            self.spark, str(self.folder / "seen"), version, self._add_batch
        )
        return deliveries.writeStream.foreachBatch(sink)

    def _add_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        late = col("_late")
        daily_counts = deliveries.groupBy("_day", "payment_type").agg(
            count_if(~late).alias("attempts"),
            count_if(~late & col("_failed")).alias("failures"),
            count_if(late).alias("late_deliveries"),
        )
        window = F.window("_day", f"{self._window_days} days", "1 day")
        windows = daily_counts.select(
            window["start"].alias("window_start"), "payment_type", *self._COUNTS
        )
        self._table.apply(windows, batch_id)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "payment_type").agg(*_sums(cls._COUNTS))


class DailyRevenue(StreamJob):
    """Total orders and paid revenue by day and category, handling late, duplicate and amended orders.

    A ledger stores each order's current contribution. A newer version adds its contribution to the
    summary and retracts the old one. Revenue is summed separately by magnitude, so that retracting
    an extreme price leaves no floating-point error in the sum of the ordinary ones.
    """

    _GROUP = ("order_date", "product_category")
    _COUNTS = ("order_count", "paid_orders", "revenue")
    _CONTRIBUTION = (
        "order_date date, product_category string, magnitude long,"
        " order_count long, paid_orders long, revenue double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._summary = MergedTable(
            spark, str(self.folder / "summary"), self._CONTRIBUTION, self._merge
        )
        self._ledger = MergedTable(
            spark,
            str(self.folder / "ledger"),
            f"order_id long, received_at timestamp_ntz, {self._CONTRIBUTION}",
            self._latest,
        )

    def result(self) -> DataFrame:
        """Return one row per day and category, omitting groups with no remaining orders."""
        non_empty_groups = self._summary.read().filter(col("order_count") > 0)
        return non_empty_groups.groupBy(*self._GROUP).agg(*_sums(self._COUNTS))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_paid = col("payment_txn_success") == PAID
        revenue = when(
            is_paid & is_finite("price"), col("price") * col("qty")
        ).otherwise(0.0)
        contributions = stream.select(
            "order_id",
            "received_at",
            day_of("datetime").alias("order_date"),
            fill_unknown("product_category").alias("product_category"),
            floor(log(10_000.0, F.abs(revenue))).alias("magnitude"),
            lit(1).cast("long").alias("order_count"),
            is_paid.cast("long").alias("paid_orders"),
            revenue.alias("revenue"),
        )
        return contributions.writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, contributions: DataFrame, batch_id: int) -> None:
        incoming_df = self._latest(contributions).persist()
        try:
            # Write the summary first: a crash between the writes leaves the ledger state the deltas used.
            if not self._summary.has_batch(batch_id):
                self._summary.apply(self._changes(incoming_df), batch_id)
            self._ledger.apply(incoming_df, batch_id)
        finally:
            incoming_df.unpersist()

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Return deltas that add each version newer than the ledger's and retract the one it replaces."""
        id_filter = build_id_range_filter(incoming_df)
        existing_df = self._ledger.read(
            lambda df: df.filter(id_filter).join(incoming_df, "order_id", "semi")
        )

        def build_delta(sign: int) -> Column:
            counts = ((col(name) * sign).alias(name) for name in self._COUNTS)
            return struct(*self._GROUP, "magnitude", *counts)

        previous_received_at = col("received_at").alias("_known")
        retractions = existing_df.select(
            "order_id", previous_received_at, build_delta(-1).alias("_old")
        )
        is_newer = ~holds(col("received_at") <= col("_known"))
        upserts = incoming_df.join(retractions, "order_id", "left").filter(is_newer)
        deltas = upserts.select(inline(array(build_delta(1), "_old")))
        return deltas.filter(isnotnull("order_count"))

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return get_latest_versions(df, "order_id", "received_at")

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*cls._GROUP, "magnitude").agg(*_sums(cls._COUNTS))
        return merged_df.filter(any_of(col(name) != 0 for name in cls._COUNTS))


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]

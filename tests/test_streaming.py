"""Streaming results must be independent of batching, arrival order, restarts and batch replays."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from ordersynth.plans.orders import ATTRIBUTE_COLUMNS
from ordersynth.queries import attributes, dimensions, generation, streams
from ordersynth.schemas import TABLE_SCHEMAS, to_ddl
from ordersynth.sources.files import StoragePath
from ordersynth.sources.tables import read_table
from ordersynth.streaming.history import DeduplicatingSink, build_id_range_filter
from ordersynth.streaming.job import read_parquet_stream
from ordersynth.streaming.orders import OrderDedup, OrderSynthesis
from ordersynth.streaming.summaries import (
    DailyRevenue,
    PaymentFailureWatch,
    RecurrenceSchedule,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    physical_plan,
    table_rows,
    write_table,
    write_tables,
)


class FileStreamSource:
    """A Parquet streaming source for tests that reads each added file as one micro-batch."""

    def __init__(self, spark, base_dir, table):
        self._inbox = base_dir / "arrivals"
        self._table = table
        self._inbox.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._inbox), to_ddl(TABLE_SCHEMAS[table]), files_per_batch=1
        )

    def deliver(self, rows):
        file_index = len(list(self._inbox.iterdir()))
        staging_path = self._inbox.parent / "draft.parquet"
        write_table(staging_path, self._table, rows)
        staging_path.rename(self._inbox / f"{file_index}.parquet")


def inject_failure_after_next_commit(monkeypatch, job, stream_df):
    """Fail the job after its next output commit, before Spark checkpoints the batch as complete."""
    original_rename = StoragePath.rename

    def rename_then_fail(source, target):
        original_rename(source, target)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(StoragePath, "rename", rename_then_fail)
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (DailyRevenue, "order_log", streams.STREAM_DAILY_CATEGORY_REVENUE_SQL),
        (PaymentFailureWatch, "order_log", streams.STREAM_PAYMENT_FAILURE_RATE_SQL),
        (RecurrenceSchedule, "base_orders", streams.STREAM_RECURRENCE_DUE_SQL),
    ],
    ids=["revenue", "failures", "schedule"],
)
def test_batch_replay_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, job, table, statement
):
    rows = table_rows(awkward, table)[::-1]
    source = FileStreamSource(spark, tmp_path, table)
    source.deliver(rows[0::3])
    job(spark, str(tmp_path)).catch_up(source.stream)
    source.deliver(rows[1::3])
    inject_failure_after_next_commit(
        monkeypatch, job(spark, str(tmp_path)), source.stream
    )
    source.deliver(rows[2::3])
    assert_matches_sql(
        job(spark, str(tmp_path)).catch_up(source.stream), statement, awkward
    )


def test_deduplication_state_persists_across_restarts(spark, awkward, tmp_path):
    rows = table_rows(awkward, "order_log")
    source = FileStreamSource(spark, tmp_path, "order_log")
    negative_zeros = [row | {"price": -0.0} for row in rows if row["price"] == 0]
    for batch in (rows[::2], rows, negative_zeros):
        source.deliver(batch)
        result_df = OrderDedup(spark, str(tmp_path)).catch_up(source.stream)
    assert_matches_sql(result_df, streams.STREAM_ORDER_DEDUP_SQL, awkward)


def test_running_query_processes_new_files(spark, awkward, tmp_path):
    rows = table_rows(awkward, "base_orders")
    source = FileStreamSource(spark, tmp_path, "base_orders")
    job = RecurrenceSchedule(spark, str(tmp_path))
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for batch in (rows[::2], rows[1::2]):
            source.deliver(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams.STREAM_RECURRENCE_DUE_SQL, awkward)


def test_order_update_retracts_previous_version_from_aggregates(spark, tmp_path):
    def make_record(order_id, version, day, price):
        timestamps = {
            "datetime": datetime(2024, 1, day),
            "received_at": datetime(2024, 2, version),
        }
        return {
            "order_id": order_id,
            "price": price,
            "qty": 1,
            "payment_txn_success": "Y",
            **timestamps,
        }

    source = FileStreamSource(spark, tmp_path, "order_log")
    for batch in (
        [
            make_record(1, 2, 1, 0.25),
            make_record(2, 2, 1, 1e30),
            make_record(3, 2, 9, 4.0),
        ],
        [
            make_record(1, 1, 5, 7.0),
            make_record(2, 3, 1, 2.0),
            make_record(3, 3, 1, 4.0),
        ],
    ):
        source.deliver(batch)
        result_df = DailyRevenue(spark, str(tmp_path)).catch_up(source.stream)
    assert result_df.collect() == [(date(2024, 1, 1), "unknown", 3, 3, 6.25)]


def test_streamed_orders_match_batch_job(
    spark, awkward, tmp_path, monkeypatch, either_size
):
    def make_job():
        catalog_df = dimensions.product_catalog(spark, awkward)
        return OrderSynthesis(
            spark, str(tmp_path), read_table(spark, awkward, "shoppers"), catalog_df
        )

    picks = table_rows(awkward, "product_picks")
    source = FileStreamSource(spark, tmp_path, "product_picks")
    source.deliver(picks[1::2])
    inject_failure_after_next_commit(monkeypatch, make_job(), source.stream)
    source.deliver(picks[0::2])
    orders_df = make_job().catch_up(source.stream)

    generated_df = orders_df.select(*TABLE_SCHEMAS["product_picks"], *ATTRIBUTE_COLUMNS)
    assert to_multiset(generated_df) == to_multiset(
        generation.picks_as_orders(spark, awkward)
    )
    enrichment_sql = f"""
        SELECT pick_id, customer_id, product_id, customer_name, city, country, product_name,
               product_category, {attributes.PRICE_NUMBER_SQL} AS list_price
        FROM product_picks LEFT JOIN shoppers USING (customer_id)
        LEFT JOIN ({dimensions.DISTINCT_PRODUCTS_SQL}) USING (product_id)"""
    assert_matches_sql(
        orders_df.drop("price", *ATTRIBUTE_COLUMNS), enrichment_sql, awkward
    )
    for order in orders_df.collect():
        price_factor = 0.75 if order.datetime.month >= 10 else 1
        assert order.price == (order.list_price and order.list_price * price_factor)


def test_backfill_is_idempotent_and_preserves_session_config(spark, small, tmp_path):
    original_conf = spark.conf.getAll
    streams.stream_recurrence_due(spark, small, str(tmp_path))
    rerun_df = streams.stream_recurrence_due(spark, small, str(tmp_path))
    assert_matches_sql(rerun_df, streams.STREAM_RECURRENCE_DUE_SQL, small)
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("files", [1, 2, 3])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_order_synthesis, "product_picks"),
        (streams.stream_order_dedup, "order_log"),
        (streams.stream_recurrence_due, "base_orders"),
        (streams.stream_daily_category_revenue, "order_log"),
        (streams.stream_payment_failure_rate, "order_log"),
    ],
)
def test_rerun_ingests_new_file(spark, small, tmp_path, job, table, files):
    input_dir = write_tables(tmp_path / "tables", {})
    output_dir = tmp_path / "output"
    table_path = tmp_path / "tables" / f"{table}.parquet"
    rows = table_rows(small, table)[:120]
    table_path.unlink()
    table_path.mkdir()
    for file_index in range(files):
        write_table(
            table_path / f"{file_index}.parquet", table, rows[file_index:90:files]
        )
    job(spark, input_dir, str(output_dir))
    assert len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*"))) >= 3

    write_table(table_path / "added.parquet", table, rows[90:])
    result_df = job(spark, input_dir, str(output_dir))
    if statement := getattr(streams, f"{job.__name__.upper()}_SQL", None):
        assert_matches_sql(result_df, statement, input_dir)
    else:
        assert_matches_sql(
            result_df.select(*TABLE_SCHEMAS[table]), f"SELECT * FROM {table}", input_dir
        )


def test_rewritten_source_file_is_rejected(spark, small, tmp_path):
    rows = table_rows(small, "base_orders")
    input_dir = write_tables(tmp_path / "tables", {"base_orders": rows[:10]})
    streams.stream_recurrence_due(spark, input_dir, str(tmp_path))
    write_tables(tmp_path / "tables", {"base_orders": rows[:20]})
    with pytest.raises(ValueError, match="rewritten"):
        streams.stream_recurrence_due(spark, input_dir, str(tmp_path))


def test_skewed_duplicates_are_aggregated_in_jvm_before_shuffle(spark, tmp_path):
    def sink(new_df, _):
        plan = physical_plan(new_df)
        assert "Arrow" not in plan and "Aggregate" in plan.rpartition("Exchange")[2]
        emitted_rows.extend(new_df.collect())

    emitted_rows = []
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr("sign(id)::long AS order_id")
    DeduplicatingSink(spark, str(tmp_path), lit("only version"), sink)(skewed_df, 0)
    assert sorted(emitted_rows) == [(0,), (1,)]


def test_id_range_filter_skips_gap_between_old_and_recent_ids(spark):
    history_df = spark.range(100_000).toDF("order_id")
    batch_df = history_df.filter("order_id = 5 OR order_id >= 99990")
    assert history_df.filter(build_id_range_filter(batch_df)).count() == 11

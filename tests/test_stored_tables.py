"""Tests for jobs that update or split stored tables: batching, restarts, rejects, checkpoints."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from ordersynth.plans.upserts import CatalogStore, OrderStore
from ordersynth.queries import deliveries, models, quality, sampling
from ordersynth.schemas import ORDER_COLUMNS
from ordersynth.sources import merged_table
from ordersynth.sources.files import StoragePath
from ordersynth.sources.merged_table import MergedTable
from ordersynth.sources.scratch import materialize, get_checkpoint_dir
from ordersynth.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    read_latest_orders,
    physical_plan,
    table_rows,
    write_tables,
)


def make_out_of_order_batches(df, time_col):
    """Return three out-of-order batches plus two replays, one with its old ID and one renamed."""
    bucket = pmod(F.hash(time_col), lit(3))
    batch_buckets = [("c", 2), ("a/1", 0), ("b", 1), ("c", 2), ("d", 0)]
    return [
        (batch_id, df.filter(bucket == bucket_id))
        for batch_id, bucket_id in batch_buckets
    ]


def make_counter_table(spark, path, key=None):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergedTable(spark, str(path), "id long, n long", sum_counts, key)


def make_unit_counts(spark, num_keys):
    return spark.range(num_keys).withColumn("n", lit(1))


def test_catalog_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path
):
    scrape_df = read_table(spark, awkward, "product_scrape")
    for batch_id, batch_df in make_out_of_order_batches(scrape_df, "scraped_at"):
        CatalogStore(spark, str(tmp_path)).apply(batch_df, batch_id)
    catalog = CatalogStore(spark, str(tmp_path))
    assert_matches_sql(catalog.read(), deliveries.UPSERTED_CATALOG_SQL, awkward)
    rejected_df = spark.read.parquet(str(catalog.rejects)).drop("batch")
    assert (
        to_multiset(rejected_df)
        == to_multiset(scrape_df.filter("sku IS NULL"))
        != Counter()
    )


def test_order_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path
):
    for batch_id, batch_df in make_out_of_order_batches(
        read_table(spark, awkward, "order_log"), "received_at"
    ):
        OrderStore(spark, str(tmp_path)).apply(batch_df, batch_id)
    stored_df = OrderStore(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, deliveries.MERGED_ORDERS_SQL, awkward)


def test_merges_corrected_input_with_same_time_range_and_row_count(
    spark, small, tmp_path
):
    original = table_rows(small, "order_log")[:100]
    corrected = [row | {"order_id": -1 - row["order_id"]} for row in original]
    for name, rows in (("first", original), ("second", corrected)):
        input_dir = write_tables(tmp_path / name, {"order_log": rows})
        merged_df = deliveries.merged_orders(spark, input_dir, str(tmp_path / "orders"))
    assert {row.order_id for row in merged_df.collect()} == {
        row["order_id"] for row in original + corrected
    }


def test_rerun_with_appended_rows_does_not_duplicate_rejects(spark, awkward, tmp_path):
    rows = table_rows(awkward, "product_scrape")
    extended_tables = {
        "product_scrape": [*rows, rows[0] | {"sku": None, "name": "one more"}]
    }
    for input_dir in (
        awkward,
        extended_dir := write_tables(tmp_path / "grown", extended_tables),
    ):
        deliveries.upserted_catalog(spark, input_dir, str(tmp_path / "catalog"))
    rejected_df = spark.read.parquet(str(tmp_path / "catalog" / "rejects")).drop(
        "batch"
    )
    assert to_multiset(rejected_df) == to_multiset(
        read_table(spark, extended_dir, "product_scrape").filter("sku IS NULL")
    )


def test_read_merges_only_keys_from_small_deltas(spark, tmp_path):
    table = make_counter_table(spark, tmp_path, key="id")
    table.apply(make_unit_counts(spark, 100_000), "backfill")
    table.apply(make_unit_counts(spark, 2), "change")
    assert "LeftAnti" in physical_plan(table.read())
    assert dict(table.read().groupBy("n").count().collect()) == {1: 99_998, 2: 2}


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (quality.scrape_validation, "quarantine"),
        (quality.defect_repair, "quarantine"),
        (sampling.customer_extract, "product_scrape.parquet"),
    ],
)
def test_interrupted_job_can_be_rerun(
    spark, small, empty, tmp_path, monkeypatch, job, last_table
):
    original_rename = StoragePath.rename

    def fail_on_last_table(source, target):
        if str(target).endswith(last_table):
            raise RuntimeError("stopped by the test")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="the test"):
        patch.setattr(StoragePath, "rename", fail_on_last_table)
        job(spark, small, str(tmp_path))
    assert to_multiset(job(spark, small, str(tmp_path))) == to_multiset(
        job(spark, small)
    )
    assert (tmp_path / last_table).exists()
    with pytest.raises(FileExistsError, match="other inputs"):
        job(spark, empty, str(tmp_path))


def test_lookalike_orders_reuse_saved_model_without_order_log(spark, small, tmp_path):
    expected = to_multiset(models.lookalike_orders(spark, small, str(tmp_path)))
    read_table(spark, small, "shoppers").write.parquet(
        str(tmp_path / "shoppers.parquet")
    )
    assert (
        to_multiset(models.lookalike_orders(spark, str(tmp_path), str(tmp_path)))
        == expected
    )


def test_batch_retried_after_failed_commit_is_applied_once(
    spark, tmp_path, monkeypatch
):
    make_counter_table(spark, tmp_path).apply(make_unit_counts(spark, 2), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "rename", lambda *_: 1 / 0)
        make_counter_table(spark, tmp_path).apply(make_unit_counts(spark, 3), 1)
    table = make_counter_table(spark, tmp_path)
    assert dict(table.read().collect()) == {0: 1, 1: 1}
    for batch_id in (0, 1, 1):
        table.apply(make_unit_counts(spark, 3), batch_id)
    assert dict(table.read().collect()) == {0: 2, 1: 2, 2: 1}
    assert len(table.unused_parts()) == 1


def test_stale_writer_is_rejected(spark, tmp_path):
    stale_writer = make_counter_table(spark, tmp_path)
    make_counter_table(spark, tmp_path).apply(make_unit_counts(spark, 1), "first")
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.apply(make_unit_counts(spark, 2), "second")
    assert make_counter_table(spark, tmp_path).read().collect() == [(0, 1)]


def test_compacts_small_batches_without_rewriting_base_files(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.apply(make_unit_counts(spark, 100_000), "backfill")
    backfill_files = set(table.read().inputFiles())
    for batch_id in range(7):
        table.apply(make_unit_counts(spark, 1), batch_id)
    files = set(table.read().inputFiles())
    assert backfill_files <= files and len(files - backfill_files) <= 2
    assert table.read().filter("n > 1").collect() == [(0, 8)]


def test_writer_deletes_only_its_own_compacted_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "GRACE_COMMITS", 0)
    make_counter_table(spark, tmp_path).apply(make_unit_counts(spark, 1), "earlier run")
    previous_parts = list((tmp_path / "parts").iterdir())
    table = make_counter_table(spark, tmp_path)
    for batch_id in range(4):
        table.apply(make_unit_counts(spark, 1), batch_id)
    assert table.unused_parts() == list(map(str, previous_parts))
    assert table.read().collect() == [(0, 5)]


def test_scrape_is_split_into_accepted_and_quarantined_rows(spark, awkward, tmp_path):
    quality.scrape_validation(spark, awkward, str(tmp_path))
    scrape_df = read_table(spark, awkward, "product_scrape")
    accepted_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert to_multiset(
        accepted_df.union(rejected_df).select(scrape_df.columns)
    ) == to_multiset(scrape_df)
    is_invalid = expr("missing_sku OR missing_name OR bad_price")
    assert set(to_multiset(accepted_df.select(is_invalid))) == {(False,)}
    assert set(to_multiset(rejected_df.select(is_invalid))) == {(True,)}


def test_repair_stores_fixed_orders_and_quarantines_originals(spark, awkward, tmp_path):
    report = {
        row[0]: row
        for row in quality.defect_repair(spark, awkward, str(tmp_path)).collect()
    }
    expected = {"orders": [], "quarantine": []}
    for order in read_latest_orders(awkward):
        repair_result = report[order["order_id"]]
        if repair_result.status == "quarantined":
            expected["quarantine"].append(order)
        else:
            expected["orders"].append(order | repair_result.asDict())
    for name, orders in expected.items():
        rows = [tuple(order[column] for column in ORDER_COLUMNS) for order in orders]
        assert_same_rows(spark.read.parquet(str(tmp_path / name)).collect(), rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

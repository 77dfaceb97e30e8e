"""Helpers for joining results computed on narrow tables back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    struct,
)

from ordersynth.functions.draws import RandomDraws
from ordersynth.llm.text import null_to_empty, text_hash
from ordersynth.operators.copies import repeat_rows
from ordersynth.operators.joins import Dimension, lookup, lookup_sparse
from ordersynth.sources.scratch import materialize

# The initial sample oversamples by this factor and targets at least this many texts per class.
_OVERSAMPLE_FACTOR = 1.5
_MIN_SAMPLE_SIZE = 50


def row_key() -> Column:
    """Return a compact, non-null join key of document id and text hash. Duplicate rows share it."""
    return struct("doc_id", text_hash())


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row of a materialized table ``copies`` times, numbered from 1 in ``copy``."""
    max_copies = df.agg(F.max("copies")).first()[0] or 0
    return repeat_rows(df, col("copies"), "copy", at_most=max_copies)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_fact"
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    *,
    needed: Column | None = None,
    like: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` on ``join_key``; return the result and the added column's name.

    ``lookup_df`` must be unique on its first column. The added column is a struct of its other
    columns, or null for an unmatched key. Rows are shuffled only if ``lookup_df`` is too large to
    broadcast, and then only those that satisfy ``needed``. ``like`` is an optional, cheap
    single-column DataFrame that approximates the key distribution of those rows.
    """
    lookup_col = unused_column_name(df)
    temp_cols = [f"_{index}" for index in range(len(df.columns))]
    packed = lookup_df.select(
        lookup_df.columns[0], struct(*lookup_df.columns[1:])
    ).toDF("_key", "_fact")
    dimension = Dimension(packed, ["_key"])
    like = None if like is None else like.toDF("_key")
    if needed is None:
        joined = dimension.lookup(
            df.select("*", join_key).toDF(*temp_cols, "_key"), like=like
        )
    else:
        keyed = df.select("*", join_key, needed).toDF(*temp_cols, "_key", "_needed")
        joined = dimension.lookup_where(keyed, col("_needed"), like)
    return joined.select(*temp_cols, "_fact").toDF(*df.columns, lookup_col), lookup_col


def exclude_keys(
    df: DataFrame, join_key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``df`` to a single-column table of keys that match a small fraction of its rows."""
    temp_cols = [f"_{index}" for index in range(len(df.columns))]
    keyed = df.select("*", join_key).toDF(*temp_cols, "_key")
    filtered = lookup_sparse(keyed, excluded_keys.toDF("_key"), ["_key"], "anti")
    return filtered.select(*temp_cols).toDF(*df.columns)


def sample_training_texts(
    labelled: DataFrame, total_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct whole ``text`` values, stratified by ``label``, in order of random ``rank``.

    ``total_bytes`` is split equally among the non-null labels, and each label's sample ends with
    the text that reaches its budget. For a given seed, the sample depends only on the texts.
    """
    labelled = labelled.filter(isnotnull("label")).select(
        "label", null_to_empty("text").alias("text")
    )
    size = octet_length("text") + 1
    draws = RandomDraws(seed, ["text"])
    label_stats = labelled.groupBy("label").agg(
        approx_count_distinct("text").alias("texts"), avg(size).alias("mean_size")
    )
    label_stats = materialize(label_stats.repartition(1), "classes")
    bytes_per_label = total_bytes / max(label_stats.count(), 1)
    target_count = greatest(
        _OVERSAMPLE_FACTOR * bytes_per_label / col("mean_size"), lit(_MIN_SAMPLE_SIZE)
    )
    sample_rates = label_stats.select(
        "label", (target_count / col("texts")).alias("rate")
    )
    ranked = lookup(labelled, sample_rates, ["label"]).withColumn(
        "rank", draws.uniform("sample.rank")
    )
    sampled = ranked.filter(col("rank") < col("rate")).drop("rate").distinct()
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("label").orderBy("rank", "text")) - size
    )
    return (
        sampled.withColumn("before", preceding_bytes)
        .filter(col("before") < bytes_per_label)
        .drop("before")
    )

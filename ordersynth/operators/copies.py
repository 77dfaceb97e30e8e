"""Row replication and duplicate numbering that scale to any number of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from ordersynth.session import get_shuffle_partitions

COPIES_PER_BLOCK = 1 << 18


def repeat_rows(
    df: DataFrame, times: Column, name: str, at_most: int | None = None
) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in the column ``name``.

    Very large repeat counts are split into blocks that are exploded by different tasks. Pass a
    known upper bound on ``times`` as ``at_most`` to skip this step when it is unnecessary.
    """
    with_counts = df.withColumn("_times", times.cast("long"))
    count = col("_times")

    def explode_range(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        copy_numbers = when(first <= last, sequence(first, last))
        return rows.select(*df.columns, explode(copy_numbers).alias(name))

    if at_most is not None and at_most <= COPIES_PER_BLOCK:
        return explode_range(with_counts, lit(1), count)
    first = col("_first")
    blocks = (
        with_counts.filter(count > COPIES_PER_BLOCK)
        .withColumn("_first", explode(sequence(lit(1), count, lit(COPIES_PER_BLOCK))))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    unsplit = explode_range(
        with_counts.filter(count <= COPIES_PER_BLOCK), lit(1), count
    )
    return unsplit.unionByName(
        explode_range(blocks, first, least(first + (COPIES_PER_BLOCK - 1), count))
    )


def number_copies(df: DataFrame, name: str, at_most: int | None = None) -> DataFrame:
    """Number duplicate rows from 1, so that the original columns and ``name`` form a unique key."""
    with_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(with_counts, col("_copies"), name, at_most).drop("_copies")

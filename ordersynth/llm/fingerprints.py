"""Weighted SimHash fingerprints and near-duplicate search within a Hamming radius.

A fingerprint depends only on its text, so stored ones stay comparable with later crawls. The
search uses permuted block tables (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007): each table moves a different combination of bit blocks to the front, and close
fingerprints share those leading bits in at least one table. Here the leading blocks are selected
with a bit mask to form an equi-join key. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    explode_outer,
    expr,
    format_string,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import ColumnOrName, as_column
from ordersynth.llm.hamming import BITS, block_masks, assign_buckets
from ordersynth.llm.rows import join_by_key, explode_copies
from ordersynth.llm.text import normalized_words, shingle, shingle_starts, text_hash
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

_BUCKET_ROWS = 8
_MAX_TERM_WEIGHT = 32


def weight_by_length(term: Column) -> Column:
    """Return a term's capped byte length, a proxy for rarity that needs no corpus statistics."""
    return least(octet_length(term), lit(_MAX_TERM_WEIGHT))


def fingerprint_documents(
    docs: DataFrame,
    term_words: int = 3,
    weight_fn: Callable[[Column], Column] = weight_by_length,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys`` and the 64-bit SimHash ``fingerprint`` of its full text.

    Terms are shingles of ``term_words`` words, ignoring case and punctuation. Each occurrence adds
    its ``weight_fn`` weight to the bits set in its hash and subtracts it from the others. Ties
    resolve to 0, so a null text or a text without words has fingerprint 0.
    Duplicate rows are preserved, and other columns are ignored. Weights are aggregated map-side,
    so only one row per document is shuffled.
    """
    group_cols = [*keys, "text_hash"]
    start = col("_start")
    tokenized = repartition_if_small(docs.select(*keys, "text"))
    tokenized = tokenized.select(
        *keys, text_hash(), normalized_words("text").alias("_words")
    )
    starts = explode_outer(shingle_starts("_words", term_words)).alias("_start")
    terms = tokenized.select("*", starts).withColumn(
        "_term", shingle("_words", start, term_words)
    )
    weighted_hashes = terms.select(
        *group_cols,
        (coalesce(start, lit(0)) == 0).alias("_opens"),
        xxhash64("_term").alias("_hash"),
        when(start.isNull(), 0).otherwise(weight_fn(col("_term"))).alias("_weight"),
    )
    bit_weights = weighted_hashes.groupBy(*group_cols).agg(
        count_if("_opens").alias("copies"),
        F.sum("_weight").alias("_all"),
        *(
            expr(f"sum(_weight * (_hash >> {bit} & 1)) AS _for_{bit}")
            for bit in range(BITS)
        ),
    )
    bit_exprs = (
        f"if(_for_{bit} > _all - _for_{bit}, 1L << {bit}, 0L)" for bit in range(BITS)
    )
    fingerprints = bit_weights.select(
        *keys, "copies", expr(" | ".join(bit_exprs)).alias("fingerprint")
    )
    return explode_copies(materialize(fingerprints, "fingerprints")).select(
        *keys, "fingerprint"
    )


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return format_string("%016x", fingerprint)


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_near_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return unique pairs of distinct fingerprints within ``radius``.

    The output columns are ``low``, ``high`` and ``distance``. Documents that share a fingerprint
    are not expanded into pairs. Null fingerprints are ignored.
    """
    matches = _find_matches(_count_by_fingerprint(fingerprints), radius)
    neighbours = explode_outer("near.fingerprint").alias("high")
    pairs = matches.select(col("fingerprint").alias("low"), neighbours).filter(
        "low < high"
    )
    return pairs.withColumn("distance", distance("low", "high"))


def count_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``neighbours``, the number of other rows whose ``fingerprint`` is within the radius.

    Matches are never exploded into one row per pair. A null fingerprint has no neighbours.
    """
    counts = _count_by_fingerprint(fingerprints)
    near_count = aggregate(
        "near.rows", lit(0).cast("long"), lambda acc, count: acc + count
    )
    subtotals = counts.select("fingerprint", (col("rows") - 1).alias("rows"))
    subtotals = subtotals.union(
        _find_matches(counts, radius).select("fingerprint", near_count)
    )
    totals = (
        subtotals.groupBy("fingerprint")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 0")
    )
    joined, totals_col_name = join_by_key(fingerprints, col("fingerprint"), totals)
    return joined.withColumn(
        "neighbours", coalesce(col(totals_col_name)["rows"], lit(0))
    ).drop(totals_col_name)


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.select("fingerprint").dropna()
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("rows")), "distinct"
    )


def _find_matches(counts: DataFrame, radius: int) -> DataFrame:
    """Probe every sub-bucket of each fingerprint's buckets and collect the matches in ``near``.

    To avoid duplicates, a pair is reported only by the first table in which it shares a bucket.
    """
    masks = block_masks(radius, counts.count(), _BUCKET_ROWS)
    buckets = assign_buckets(counts, masks)
    join_keys = ["table", "key", "part"]
    entries = collect_list(struct("fingerprint", "rows")).alias("entries")
    probes = buckets.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    earlier_masks = F.slice(constant_array(masks, "bigint"), 1, col("table"))

    def is_new_match(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(col("fingerprint"))
        already_matched = exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return bit_count(diff_bits).between(1, radius) & ~already_matched

    candidates = probes.join(buckets.groupBy(*join_keys).agg(entries), join_keys)
    return candidates.select(
        "fingerprint", F.filter("entries", is_new_match).alias("near")
    )

"""Mix sources by target weight into shuffled shards of equal size.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word
count. The source's target is converted to an exact block quota, which a hypergeometric splitting
tree distributes across shards as disjoint ranges. Each range indexes into a per-epoch permutation
of the source's blocks, so sampling is without replacement within an epoch. Finally, blocks are
shuffled within each shard. Only built-in Spark functions are used, and document text is not moved
until :meth:`Mixture.texts` is called.

Any number of sources is supported. Very small ones are pooled in the tree, and a keyed permutation
maps each pool's draws back to its sources. This preserves the distribution and the exact quotas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.draws import RandomDraws
from ordersynth.functions.values import is_finite
from ordersynth.llm.rows import explode_copies, row_key
from ordersynth.llm.splitting import permute_index, split_quotas, integer_divide
from ordersynth.llm.text import split_on_whitespace
from ordersynth.operators.copies import repeat_rows
from ordersynth.operators.ids import NumberedRows, number_rows
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

# Sources below this fraction of the mixture are pooled to limit the size of the tree's nodes.
POOLED_SHARE = 1 / 512

_MAX_FILES = 100_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling ``budget`` times the corpus word count, in at most ``max_epochs``."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"impossible settings: {self}")


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: its sources, its documents, and the document spans assigned to each shard."""

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size`` and ``taken`` (words sampled) per input row.

        Each row also includes the ``source_size`` and ``target`` of its source.
        """
        sampled_counts = self.pieces.groupBy("offset").agg(
            F.sum("words").alias("taken")
        )
        non_empty_docs = self.documents.filter("size > 0").join(
            sampled_counts, "offset", "left"
        )
        all_docs = non_empty_docs.unionByName(
            self.documents.filter("size = 0"), True
        ).fillna({"taken": 0})
        return all_docs.select(
            "key.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Extract the sampled text from the documents used for planning, with one task per shard.

        Rows are in training order: by ``shard``, block ``position`` in the shard, and span
        ``place`` in the block. A span covers ``words`` words starting at ``first_word``. Whitespace
        is preserved, so a document's spans for one ``epoch`` concatenate to its ``text``.
        """
        span = struct(
            "shard", "position", "place", "source", "epoch", "first_word", "words"
        )
        grouped = self.pieces.groupBy("offset", "key", "copies", "size")
        doc_spans = materialize(
            grouped.agg(collect_list(span).alias("cuts")).drop("offset"), "cuts"
        )
        keyed_docs = docs.select(row_key().alias("key"), "text")
        joined = lookup(keyed_docs, doc_spans.filter("copies = 1"), ["key"], "inner")
        if not (duplicates := doc_spans.filter("copies > 1")).isEmpty():
            deduplicated = lookup(
                keyed_docs, duplicates.select("key").distinct(), ["key"], "semi"
            ).distinct()
            joined = joined.unionByName(
                lookup(duplicates, deduplicated, ["key"], "inner")
            )

        needs_split = array_min("cuts.words") < col("size")
        words = when(
            needs_split, regexp_extract_all("text", lit(r"\s*+\S++(?:\s++\z)?"), 0)
        )
        spans = joined.withColumn("parts", words).select("*", inline_outer("cuts"))
        span_text = array_join(
            F.slice("parts", col("first_word") + 1, col("words")), ""
        )
        text = when(isnull("parts"), col("text")).otherwise(span_text).alias("text")
        sort_columns = ["shard", "position", "place"]
        mixture = spans.select(
            *sort_columns, "key.doc_id", "source", "epoch", "first_word", "words", text
        )
        partitioned = mixture.repartitionById(
            min(self.shards, _MAX_FILES), col("shard").cast("int")
        )
        return partitioned.sortWithinPartitions(*sort_columns)


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings | None = None
) -> Mixture:
    """Plan a mixture in which each ``source`` contributes words in proportion to its ``weight``.

    Sources are capped at ``max_epochs``, and the excess is redistributed to the others by weight.
    Each source contributes exactly its target, rounded to a whole word. Null is a valid source.
    Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    Words are split on ASCII whitespace, so null or blank texts have size 0 and are never sampled.
    Duplicate rows count as separate documents, and the result is independent of row order.
    """
    settings = settings or MixSettings()
    word_count = F.size(split_on_whitespace("text")).cast("long").alias("size")
    input_docs = repartition_if_small(docs.select("doc_id", "source", "text"))
    grouped = input_docs.select("source", row_key().alias("key"), word_count).groupBy(
        "source", "key", "size"
    )
    doc_sizes = materialize(grouped.agg(F.count("*").alias("copies")), "sizes")
    sort_key = RandomDraws(settings.seed, ["key", "copy"]).bits("mix.order")
    doc_offsets = number_rows(
        explode_copies(doc_sizes), "offset", ["source", sort_key, "key", "copy"], "size"
    ).rows

    quotas = _compute_quotas(_join_source_weights(doc_offsets, weights), settings)
    sources = number_rows(quotas, "first_ticket", ["source"], "quota")
    documents = lookup(doc_offsets, sources.rows, ["source"], null_safe=True)
    num_shards = max(math.ceil(sources.total / settings.shard_blocks), 1)
    spans = _pieces(
        documents, _sample_blocks(sources, num_shards, settings), settings.block_words
    )
    return Mixture(sources.rows, documents, spans, num_shards)


def _join_source_weights(doc_offsets: DataFrame, weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter(is_finite(weight) & (weight > 0)).select(
        "source", weight
    )
    sources = (
        doc_offsets.unionByName(valid_weights, True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.min("offset").alias("source_offset"),
            coalesce(F.sum("weight"), lit(0.0)).alias("weight"),
        )
    )
    return materialize(sources.dropna(subset="source_size"), "sources")


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Return the target words per unit weight after redistributing the excess of capped sources.

    Uses Newton's method, which converges in a few passes for any number of sources.
    """
    size = col("source_size")
    weight = col("weight")
    max_words = size * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = settings.budget * F.sum(size) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        [next_estimate] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's word ``target``, its rounded value ``wanted``, and its block ``quota``."""

    def count_blocks(word_count: Column) -> Column:
        return integer_divide(
            word_count + (settings.block_words - 1), settings.block_words
        )

    size = col("source_size")
    words_per_weight = _solve_words_per_weight(sources, settings)
    target = least(size * settings.max_epochs, col("weight") * words_per_weight)
    rounded_target = F.round(target).cast("long")
    epoch_words = greatest(size, lit(1))
    full_epoch_blocks = integer_divide(rounded_target, epoch_words) * count_blocks(size)
    return sources.withColumns(
        {
            "target": target,
            "wanted": rounded_target,
            "epoch_blocks": count_blocks(size),
            "quota": full_epoch_blocks + count_blocks(rounded_target % epoch_words),
        }
    )


def _assign_draws_to_shards(
    sources: NumberedRows, num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``ticket``, the global index of a draw across all sources.

    A ``lane`` of the splitting tree is one large source, or a pool of small sources whose first
    tickets share a bucket. Each bucket has at most two lanes, and only lanes are collected.
    """
    bucket_size = math.ceil(sources.total * POOLED_SHARE)
    quota = col("quota")
    group_keys = integer_divide(col("first_ticket"), bucket_size), quota >= bucket_size
    summary = struct(F.min("first_ticket").alias("start"), F.sum(quota).alias("quota"))
    summary = summary.withField("pooled", F.count("*") > 1).alias("lane")
    lane_rows = (
        sources.rows.filter(quota > 0)
        .groupBy(*group_keys)
        .agg(summary)
        .select("lane")
        .collect()
    )
    lanes = (row.lane.asDict() for row in sorted(lane_rows))
    lanes = constant_array(
        lanes, "struct<start: bigint, quota: bigint, pooled: boolean>"
    )

    root = sources.rows.sparkSession.range(1, numPartitions=1)
    leaves = split_quotas(root.select(lanes["quota"].alias("quotas")), num_shards, seed)
    lane_range = posexplode(arrays_zip("firsts", "quotas")).alias("lane", "own")
    lane = lanes[col("lane")]
    start = col("own.firsts")
    count = col("own.quotas")
    ranges = leaves.select("shard", lane_range).filter(count > 0)
    draws = ranges.withColumn("turn", explode(sequence(start, start + count - 1)))
    permuted_index = permute_index(
        col("turn"), lane["quota"], RandomDraws(seed, ["lane"], scope="pool")
    )
    draw_id = lane["start"] + when(lane["pooled"], permuted_index).otherwise(
        col("turn")
    )
    return draws.select("shard", draw_id.alias("ticket"))


def _sample_blocks(
    sources: NumberedRows, num_shards: int, settings: MixSettings
) -> DataFrame:
    """Return each sampled ``block`` with its ``shard``, ``position`` and word limit (``room``).

    A source's partial block comes last in each epoch, so only the final draw needs truncating.
    """
    draw_index = col("draw") - 1
    draws = repeat_rows(sources.rows, col("quota"), "draw", at_most=sources.total)
    draws = draws.withColumn("ticket", col("first_ticket") + draw_index)

    epoch = integer_divide(draw_index, col("epoch_blocks"))
    index_in_epoch = draw_index % col("epoch_blocks")
    num_full_blocks = integer_divide(col("source_size"), settings.block_words)
    permuted_index = permute_index(
        index_in_epoch,
        num_full_blocks,
        RandomDraws(settings.seed, ["source_offset", epoch]),
    )
    remaining_words = (
        col("wanted")
        - epoch * col("source_size")
        - index_in_epoch * settings.block_words
    )
    blocks = draws.select(
        "ticket",
        "source_offset",
        when(index_in_epoch < num_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        least(remaining_words, lit(settings.block_words)).alias("room"),
        epoch.alias("epoch"),
    )
    # Force a sort-merge join: both sides are exploded from a few rows, so Spark would
    # underestimate their size and broadcast one.
    sharded = blocks.join(
        _assign_draws_to_shards(sources, num_shards, settings.seed).hint("merge"),
        "ticket",
    )
    sort_key = RandomDraws(settings.seed, ["ticket"]).bits("mix.position")
    position = (
        row_number().over(Window.partitionBy("shard").orderBy(sort_key, "ticket")) - 1
    )
    return materialize(
        sharded.withColumn("position", position).drop("ticket"), "blocks"
    )


def _pieces(
    documents: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Return the spans where documents overlap sampled blocks. Join fan-out per block is small."""
    doc_start = col("offset") - col("source_offset")
    doc_end = doc_start + col("size")
    block_ids = sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    doc_blocks = documents.filter("size > 0").withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_columns = {
        "place": (span_start - block_start).cast("int"),
        "first_word": (span_start - doc_start).cast("int"),
        "words": (least(doc_end, block_start + col("room")) - span_start).cast("int"),
    }
    return (
        doc_blocks.join(sampled_blocks, ["source_offset", "block"])
        .withColumns(span_columns)
        .filter("words > 0")
    )

"""Quality filtering by perplexity under a Kneser-Ney model, with per-language thresholds.

The model counts every trigram in the trusted corpus and is never collected on one machine. Its
counts, and all but its most frequent words, are sharded. To score a corpus, its trigrams are
shuffled to the shards that hold their counts, and each shard returns one partial sum per document.

A lane is a scoring task that holds one replica of a shard. A wave is one pass over the documents
that runs a subset of the lanes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    sequence,
    struct,
    xxhash64,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import holds
from ordersynth.llm import kneser_ney, ngram_blocks
from ordersynth.llm.batches import Tokens, mixed, run_starts, iter_text_slices
from ordersynth.llm.kneser_ney import START, UNKNOWN, NgramTable, Unigrams, Vocabulary
from ordersynth.llm.ngram_blocks import (
    COUNT_BLOCK_SCHEMA,
    Block,
    KeyCounts,
    map_shards,
    merge_count_blocks,
    pack,
    unpack,
)
from ordersynth.llm.passages import Batches, lookup_stored_words, passages
from ordersynth.llm.rows import join_by_key
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.session import default_settings
from ordersynth.sources.scratch import materialize

# Block kinds, in the order a task consumes them. For count blocks, the kind is the n-gram order.
_UNIGRAMS, _BIGRAMS, _TRIGRAMS, _QUESTIONS = range(1, 5)

# Row of the count statistics that holds the predecessor count of each broadcast word id.
_LISTED = 0

# Costs are summed as integer multiples of this many nats, so the sum is order-independent.
_COST_UNIT = 2.0**-24

# Replicate a shard until each task's query load is below this multiple of the shard's token count.
_QUERIES_PER_TOKEN = 4
_LOAD_SAMPLE_FRACTION = 0.02

_QUERY_BATCH_SIZE = 200_000

# Quantiles are exact over log-scale perplexity buckets with a relative width of 0.1%.
_QUANTILE_STEP = 0.001

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class _Smoothing:
    """Smoothing parameters shared by all shards. ``predecessors`` covers only broadcast word ids."""

    predecessors: Broadcast[np.ndarray]
    unigrams: Unigrams
    discounts: dict[int, np.ndarray]
    unknown_cost: float


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model over lower-cased words and runs of punctuation."""

    vocabulary: Vocabulary
    counts: DataFrame
    stored_unigrams: DataFrame
    smoothing: _Smoothing

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        max_broadcast_words: int = 1_000_000,
        shard_tokens: int = 1_000_000,
    ) -> LanguageModel:
        """Fit the model on every trigram in the ``text`` column, ignoring texts without tokens.

        Words that occur once are pooled into the unknown word and share its probability. Every
        other word has its own counts. Up to ``max_broadcast_words`` of the most frequent words are
        broadcast and the rest are joined. Each task holds the counts for about ``shard_tokens``
        tokens. Neither setting affects the results.
        """
        if max_broadcast_words < 0 or shard_tokens < 1:
            raise ValueError("need listed_words >= 0 and shard_tokens > 0")
        texts = repartition_if_small(trusted_docs.select("text"))
        with default_settings(trusted_docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            vocabulary, stored_counts = _build_vocabulary(
                texts, max_broadcast_words, shard_tokens
            )
            texts = lookup_stored_words(
                texts.withColumn("key", lit(0)), vocabulary, stored_counts
            )
            trigrams = _materialize_ngram_counts(
                texts, _TRIGRAMS, _extract_trigrams, _shard_trigrams, vocabulary
            )
            bigrams = _materialize_ngram_counts(
                trigrams,
                _BIGRAMS,
                _extract_trigram_suffixes,
                _shard_bigrams,
                vocabulary,
            )
            counts = bigrams.union(trigrams)
            unigrams = _count_stored_unigrams(bigrams, vocabulary)
            return cls(
                vocabulary,
                counts,
                unigrams,
                _fit_smoothing(counts.union(unigrams), vocabulary),
            )

    def score(self, docs: DataFrame, waves: int = 4) -> DataFrame:
        """Add the ``perplexity`` of each full text, or null if the text is null or has no tokens.

        Scoring runs in up to ``waves`` passes over the documents, each of which frees its shuffle
        files before the next begins. More waves use less disk and give the same result. Texts
        seen in training score better than comparable unseen texts.
        """
        spark = docs.sparkSession
        keyed_docs = repartition_if_small(
            docs.select(_document_key().alias("key"), "text")
        )
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            keyed_docs = lookup_stored_words(
                keyed_docs, self.vocabulary, self.stored_unigrams
            )
            lanes = self._lanes(keyed_docs)
            waves = min(
                waves, math.ceil(lanes[-1] / spark.sparkContext.defaultParallelism)
            )
            wave_sums = [
                self._wave(keyed_docs, lanes, wave, waves) for wave in range(waves)
            ]
        mean_cost = F.sum("cost") / F.sum("tokens") * _COST_UNIT
        scores = (
            reduce(DataFrame.union, wave_sums)
            .groupBy("key")
            .agg(exp(mean_cost).alias("value"))
        )
        joined, lookup_col = join_by_key(
            docs, _document_key(), materialize(scores, "perplexities")
        )
        return joined.withColumn("perplexity", col(lookup_col)["value"]).drop(
            lookup_col
        )

    def _lanes(self, keyed_docs: DataFrame) -> np.ndarray:
        """Return each shard's lane offsets, sized from a sample that affects only load balancing."""
        sample = keyed_docs.sample(_LOAD_SAMPLE_FRACTION, seed=0)
        loads = sample.mapInArrow(
            partial(_count_shard_loads, self.vocabulary), "shard long, load long"
        )
        replicas = np.ones(self.vocabulary.shards, np.int64)
        lane_capacity = (
            _LOAD_SAMPLE_FRACTION * _QUERIES_PER_TOKEN * self.vocabulary.shard_tokens
        )
        for shard, load in loads.groupBy("shard").sum("load").collect():
            replicas[shard] = math.ceil(load / lane_capacity)
        return np.cumsum([0, *replicas])

    def _wave(
        self, keyed_docs: DataFrame, lanes: np.ndarray, wave: int, waves: int
    ) -> DataFrame:
        """Join trigrams to counts in every ``waves``-th lane and materialize per-document sums."""
        queries = keyed_docs.mapInArrow(
            partial(_build_queries, self.vocabulary, lanes, wave, waves),
            "lane long, keys binary, counts binary, grams binary, predecessors binary",
        )
        bounds = constant_array(lanes.tolist(), "bigint")
        shard = col("shard").cast("int")
        shard_lanes = explode(sequence(bounds[shard], bounds[shard + 1] - 1))
        counts = self.counts.withColumn("lane", shard_lanes).where(
            col("lane") % waves == wave
        )
        blocks = counts.unionByName(queries.withColumn("kind", lit(_QUESTIONS)), True)
        blocks = blocks.withColumn("shard", floor(col("lane") / waves))
        tasks = math.ceil(lanes[-1] / waves)
        score_lane = partial(_answer_queries, self.smoothing, tasks)
        partial_sums = map_shards(
            blocks, tasks, score_lane, COUNT_BLOCK_SCHEMA, order_by=["kind"]
        )
        doc_sums = map_shards(
            partial_sums, tasks, _sum_by_document, "key long, cost long, tokens long"
        )
        return materialize(doc_sums, "costs")


def flag_by_perplexity(scored_docs: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-``lang`` perplexity ``threshold`` and a ``keep`` flag for rows at or below it.

    The threshold is the given quantile of the language's ``perplexity`` values. Null languages
    form their own group. Rows with a null perplexity are not kept and do not affect thresholds.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, got {quantile}")
    language_key = struct("lang").alias("language")
    bucket = floor(log("perplexity") / _QUANTILE_STEP).alias("step")
    by_bucket = scored_docs.where(isnotnull("perplexity")).groupBy(language_key, bucket)
    histogram = by_bucket.agg(
        F.count("*").alias("rows"), F.max("perplexity").alias("highest")
    )
    window = Window.partitionBy("language")
    cdf = F.sum("rows").over(window.orderBy("step")) / F.sum("rows").over(window)
    tail_buckets = histogram.withColumn("share", cdf).where(col("share") >= quantile)
    thresholds = tail_buckets.groupBy("language").agg(F.min("highest").alias("value"))
    joined, lookup_col = join_by_key(
        scored_docs, language_key, materialize(thresholds, "thresholds")
    )
    with_threshold = joined.withColumn("threshold", col(lookup_col)["value"]).drop(
        lookup_col
    )
    return with_threshold.withColumn(
        "keep", holds(col("perplexity") <= col("threshold"))
    )


def _document_key() -> Column:
    return xxhash64("doc_id", "text")


def _build_vocabulary(
    texts: DataFrame, max_broadcast_words: int, shard_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and the count blocks of its stored (non-broadcast) words."""
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    totals = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    word_counts = totals.dropna()
    count = col("count")
    # Safe to collect: the number of distinct frequencies is only about sqrt(token count).
    spectrum = sorted(
        word_counts.groupBy(count.alias("times")).count().collect(), reverse=True
    )
    freqs, num_words = np.array(spectrum, np.int64).reshape(-1, 2).T
    not_broadcast = (freqs == 1) | (np.cumsum(num_words) > max_broadcast_words)
    cutoff_freq = int(freqs[not_broadcast].max(initial=0))
    num_singletons = int(num_words[freqs == 1].sum())
    frequent = totals.where(isnull("word") | (count > cutoff_freq)).toArrow()
    broadcast_words = frequent.drop_null().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    num_texts = (
        frequent["count"].to_numpy().sum() - broadcast_words["count"].to_numpy().sum()
    )
    counts_by_id = np.concatenate(
        [[num_texts, 0, num_singletons], broadcast_words["count"].to_numpy()]
    )
    bounds = np.concatenate([[0], np.cumsum(np.maximum(counts_by_id, 1))])
    hashes = pd.Index(broadcast_words["word"].to_numpy())
    is_stored = not_broadcast & (freqs > 1)
    vocabulary = Vocabulary(
        texts.sparkSession.sparkContext.broadcast((hashes, bounds)),
        unknown_words=num_singletons,
        shard_tokens=shard_tokens,
        stored_words=int(num_words[is_stored].sum()),
        stored_tokens=int(freqs[is_stored] @ num_words[is_stored]),
        stored_length=int(freqs[is_stored].max(initial=0)),
    )
    shard_fn = partial(_shard_words, vocabulary.word_shards)
    return vocabulary, word_counts.where(count.between(2, cutoff_freq)).mapInArrow(
        shard_fn, COUNT_BLOCK_SCHEMA
    )


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts, plus the number of texts under a null word."""
    for batch in _slice_batches(batches):
        tokens = Tokens(batch["text"], punctuation=True)
        words, counts = np.unique(tokens.hashes(), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch(
            {"word": pa.nulls(1, pa.int64()), "count": [batch.num_rows]}
        )


def _shard_words(shards: int, batches: Batches) -> Batches:
    word_counts = (
        (batch["word"].to_numpy(), batch["count"].to_numpy()) for batch in batches
    )
    return _make_word_blocks(shards, word_counts)


def _make_word_blocks(shards: int, word_counts: Iterator[KeyCounts]) -> Batches:
    for words, counts in ngram_blocks.sum_in_chunks(word_counts):
        yield from ngram_blocks.make_count_blocks(words % shards, words, counts)


def _materialize_ngram_counts(
    source: DataFrame,
    kind: int,
    extract_fn: Callable[[Vocabulary, Batches], Iterator[np.ndarray]],
    shard_fn: Callable[[Vocabulary, np.ndarray, np.ndarray], Batches],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Count n-grams, hash-partitioned to avoid skew on frequent contexts, then shard the counts."""

    def count_locally(batches: Batches) -> Batches:
        for occurrences in extract_fn(vocabulary, batches):
            grams, counts = ngram_blocks.sum_by_ngram(
                occurrences, np.ones_like(occurrences[0])
            )
            hashes = reduce(lambda acc, ids: mixed(acc + ids), grams, 0)
            yield from ngram_blocks.make_ngram_blocks(
                hashes % vocabulary.shards, grams, counts
            )

    def merge_counts(blocks: Iterator[Block]) -> Batches:
        return shard_fn(vocabulary, *ngram_blocks.merge_ngram_blocks(blocks, kind))

    partial_counts = source.mapInArrow(count_locally, COUNT_BLOCK_SCHEMA)
    counts = map_shards(
        partial_counts, vocabulary.shards, merge_counts, COUNT_BLOCK_SCHEMA
    )
    return materialize(counts, "counts").withColumn("kind", lit(kind))


def _count_stored_unigrams(bigrams: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return count blocks with the number of distinct predecessors of each stored word."""
    if not vocabulary.stored_words:
        return bigrams.where(lit(False))
    shards = vocabulary.word_shards

    def count_locally(batches: Batches) -> Batches:
        blocks = ngram_blocks.iter_blocks(batches)
        last_words = (_deduplicate_bigrams(vocabulary, block)[0] for block in blocks)
        stored_words = (words[vocabulary.is_stored(words)] for words in last_words)
        return _make_word_blocks(
            shards, ((words, np.ones_like(words)) for words in stored_words)
        )

    def merge_counts(blocks: Iterator[Block]) -> Batches:
        words, counts = merge_count_blocks(blocks)
        return ngram_blocks.make_count_blocks(words % shards, words, counts)

    counts = map_shards(
        bigrams.mapInArrow(count_locally, COUNT_BLOCK_SCHEMA),
        shards,
        merge_counts,
        COUNT_BLOCK_SCHEMA,
    )
    return materialize(counts, "counts").withColumn("kind", lit(_UNIGRAMS))


def _extract_trigrams(vocabulary: Vocabulary, batches: Batches) -> Iterator[np.ndarray]:
    return (passage.trigrams()[0] for passage in passages(vocabulary, batches))


def _extract_trigram_suffixes(_: Vocabulary, batches: Batches) -> Iterator[np.ndarray]:
    """Yield the bigram suffix of each distinct trigram. Counting them gives continuation counts."""
    for batch in _slice_batches(batches, "grams"):
        yield np.hstack(
            [unpack(grams).reshape(3, -1)[1:] for grams in batch["grams"].to_pylist()]
        )


def _shard_trigrams(
    vocabulary: Vocabulary, grams: np.ndarray, counts: np.ndarray
) -> Batches:
    return ngram_blocks.make_ngram_blocks(vocabulary.shard_of(grams), grams, counts)


def _shard_bigrams(
    vocabulary: Vocabulary, grams: np.ndarray, counts: np.ndarray
) -> Batches:
    first_shard, last_shard = vocabulary.shards_of(grams)
    # Shard ranges are never nested, so this sorts both their starts and their ends.
    order = np.argsort(first_shard + last_shard, kind="stable")
    first_shard = first_shard[order]
    last_shard = last_shard[order]
    for shard in range(first_shard[0], last_shard[-1] + 1):
        indices = order[
            last_shard.searchsorted(shard) : first_shard.searchsorted(shard, "right")
        ]
        if len(indices):
            yield ngram_blocks.make_ngram_block(
                shard, grams.take(indices, 1), counts[indices]
            )


def _deduplicate_bigrams(vocabulary: Vocabulary, block: Block) -> KeyCounts:
    """Return the last word and count of each bigram, skipping those an earlier shard also holds."""
    grams = unpack(block["grams"]).reshape(2, -1)
    is_first_replica = vocabulary.shards_of(grams)[0] == block["shard"]
    return grams[1][is_first_replica], unpack(block["counts"])[is_first_replica]


def _fit_smoothing(counts: DataFrame, vocabulary: Vocabulary) -> _Smoothing:
    partial_stats = counts.mapInArrow(
        partial(_compute_count_stats, vocabulary), "kind long, value long, total long"
    )
    stats = (
        partial_stats.groupBy("kind", "value")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    kinds, values, totals = (column.to_numpy() for column in stats.columns)
    by_kind = np.zeros((4, max(vocabulary.size, 6)), np.int64)
    by_kind[kinds, values] = totals
    predecessors = by_kind[_LISTED, : vocabulary.size]
    unigram_histogram = by_kind[_UNIGRAMS, :6] + _count_histogram(
        np.delete(predecessors, START)
    )
    return _Smoothing(
        counts.sparkSession.sparkContext.broadcast(predecessors),
        Unigrams(unigram_histogram, int(by_kind[_BIGRAMS].sum())),
        {
            k: kneser_ney.discounts(dict(enumerate(by_kind[k, :5])))
            for k in (_BIGRAMS, _TRIGRAMS)
        },
        math.log(max(vocabulary.unknown_words, 1)),
    )


def _compute_count_stats(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Compute predecessor counts for broadcast word ids and a count histogram per n-gram order."""
    totals = np.zeros((4, max(vocabulary.size, 6)), np.int64)
    for block in ngram_blocks.iter_blocks(batches):
        if block["kind"] == _BIGRAMS:
            words, counts = _deduplicate_bigrams(vocabulary, block)
            np.add.at(totals[_LISTED], words[~vocabulary.is_stored(words)], 1)
        else:
            counts = unpack(block["counts"])
        totals[block["kind"], :6] += _count_histogram(counts)
    kinds, values = totals.nonzero()
    yield pa.record_batch(
        {"kind": kinds, "value": values, "total": totals[kinds, values]}
    )


def _count_histogram(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts with bins 0, 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _count_shard_loads(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for trigrams in _extract_trigrams(vocabulary, batches):
        shards, loads = np.unique(vocabulary.shard_of(trigrams), return_counts=True)
        yield pa.record_batch({"shard": shards, "load": loads})


def _build_queries(
    vocabulary: Vocabulary, lanes: np.ndarray, wave: int, waves: int, batches: Batches
) -> Batches:
    """Yield the wave's per-lane query blocks: document keys, trigrams per document, and trigrams.

    Trigrams that end in a stored word also carry that word's predecessor count.
    """
    replicas = np.diff(lanes)
    in_wave = np.arange(lanes[-1]) % waves == wave
    for passage in passages(vocabulary, batches):
        trigrams, doc_indices = passage.trigrams()
        is_stored = vocabulary.is_stored(trigrams[2])
        predecessors = np.zeros_like(doc_indices)
        predecessors[is_stored] = passage.found[passage.found > 0]
        keys = passage.keys
        shards = vocabulary.shard_of(trigrams)
        trigram_lanes = lanes[shards] + keys[doc_indices] % replicas[shards]
        wave_indices = np.flatnonzero(in_wave[trigram_lanes])
        for lane, positions in ngram_blocks.members(trigram_lanes[wave_indices]):
            indices = wave_indices[positions]
            doc_starts = run_starts(doc_indices[indices])
            yield ngram_blocks.block(
                lane=lane,
                keys=pack(keys[doc_indices[indices[doc_starts]]]),
                counts=pack(np.diff(doc_starts, append=len(indices))),
                grams=pack(trigrams.take(indices, 1)),
                predecessors=pack(predecessors[indices[is_stored[indices]]]),
            )


def _answer_queries(
    smoothing: _Smoothing, tasks: int, blocks: Iterator[Block]
) -> Batches:
    """Yield a lane's partial sums, partitioned by document key for aggregation."""
    for keys, sums in ngram_blocks.sum_in_chunks(
        _compute_partial_sums(smoothing, blocks)
    ):
        yield from ngram_blocks.make_count_blocks(keys % tasks, keys, sums)


def _sum_by_document(blocks: Iterator[Block]) -> Batches:
    keys, sums = merge_count_blocks(blocks, counts_each=(2,))
    yield pa.record_batch({"key": keys, "cost": sums[:, 0], "tokens": sums[:, 1]})


def _compute_partial_sums(
    smoothing: _Smoothing, blocks: Iterator[Block]
) -> Iterator[KeyCounts]:
    """Load a shard's counts, then stream its queries to yield each key's cost and token count."""
    unigram_probs = smoothing.unigrams.probabilities(smoothing.predecessors.value)

    def build_table(kind: int, count_blocks: Iterable[Block]) -> NgramTable:
        grams, counts = ngram_blocks.merge_ngram_blocks(count_blocks, kind)
        return NgramTable(grams, counts, smoothing.discounts[kind], len(unigram_probs))

    tables = {kind: build_table(kind, []) for kind in smoothing.discounts}
    for kind, group in groupby(blocks, itemgetter("kind")):
        if kind != _QUESTIONS:
            tables[kind] = build_table(kind, group)
            continue
        for keys, token_counts, predecessors, trigrams in _batch_queries(group):
            words = trigrams[2]
            probs = unigram_probs.take(words, mode="clip")
            is_stored = words.view(np.uint64) >= len(unigram_probs)
            probs[is_stored] = smoothing.unigrams.probabilities(predecessors)
            probs = tables[_BIGRAMS].probabilities(trigrams[1:], probs)
            probs = tables[_TRIGRAMS].probabilities(trigrams, probs)
            nats = (words == UNKNOWN) * smoothing.unknown_cost - np.log(probs)
            costs = np.add.reduceat(
                np.rint(nats / _COST_UNIT), np.cumsum(token_counts) - token_counts
            )
            yield keys, np.column_stack([costs.astype(np.int64), token_counts])


def _batch_queries(query_blocks: Iterator[Block]) -> Iterator[Iterable[np.ndarray]]:
    """Unpack and coalesce small query blocks into bounded batches, which are cheaper to score."""
    pending, size = [], 0
    for block in query_blocks:
        trigrams = unpack(block["grams"]).reshape(3, -1)
        other_fields = (
            unpack(block[name]) for name in ("keys", "counts", "predecessors")
        )
        pending.append((*other_fields, trigrams))
        size += trigrams.shape[1]
        if size >= _QUERY_BATCH_SIZE:
            yield map(np.hstack, zip(*pending, strict=True))
            pending, size = [], 0
    if pending:
        yield map(np.hstack, zip(*pending, strict=True))


def _slice_batches(batches: Batches, column: str = "text") -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column])
    )

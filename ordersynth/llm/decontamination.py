"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item is leaked if a document contains a given fraction of its distinct shingles. Their Jaccard
similarity may still be tiny, since it falls with document size, so no single signature length
works. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), both sides are partitioned by size,
and each pair of partitions is searched only to the depth that the containment threshold requires.

A signature is the k smallest shingle hashes. If a document of at most u shingles shares at least s
with an item, the smallest shared hash is missing from its first k with probability at most
(1 - k/u)^s, and k is chosen so that this equals ``miss_rate``. The item's signature always contains
that hash. Candidate pairs are verified against the actual shingles, so there are no false
positives. Items shorter than a shingle need no signature and are found by exact n-gram matching.
Only built-in Spark functions are used. If the benchmark or the candidate set is too large to
broadcast, a Bloom filter keeps most of the corpus's hashes and texts out of the shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    min_by,
    posexplode_outer,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ordersynth.llm.rows import join_by_key, exclude_keys
from ordersynth.llm.text import (
    let,
    normalized_words,
    shingle,
    shingle_parts,
    shingle_starts,
    text_digest,
)
from ordersynth.operators.joins import Dimension, lookup, lookup_sparse
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

# A shingle found in more items than this is treated as boilerplate and ranked last for signatures.
TEMPLATE_ITEMS = 50

_PARTITIONS_PER_DOUBLING = 2


@dataclass(frozen=True)
class LeakDetector:
    """Detects leaked items from ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Matching ignores case, punctuation and whitespace. An item with fewer words than a shingle
    matches every document that contains those words consecutively, however common they are.
    Null texts and texts without words match nothing. Items are deduplicated by text, keeping the
    smallest id.
    """

    benchmark: DataFrame
    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 <= miss_rate < 1 and shingle_words > 0"
            )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``leaked_items``, ``item_id`` and ``containment`` columns.

        The last two describe the item with the highest containment, with ties broken by smallest
        id. A clean document has 0 items, a null id and a containment of 0. Duplicate rows get
        identical results.
        """
        sort_key = struct(-col("containment"), isnull("item_id"), "item_id")
        summary = (
            self.leaks(docs)
            .groupBy("digest")
            .agg(
                count("*").alias("items"),
                min_by("item_id", sort_key).alias("item_id"),
                F.max("containment").alias("containment"),
            )
        )
        joined, summary_col_name = join_by_key(docs, text_digest(), summary)
        summary_col = col(summary_col_name)
        output_cols = {
            "contaminated": summary_col.isNotNull(),
            "leaked_items": coalesce(summary_col["items"], lit(0)),
            "item_id": summary_col["item_id"],
            "containment": coalesce(summary_col["containment"], lit(0.0)),
        }
        return joined.withColumns(output_cols).drop(summary_col_name)

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows with no leaked items, leaving their columns unchanged."""
        return exclude_keys(
            docs, text_digest(), self.leaks(docs).select("digest").distinct()
        )

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return one row per leak: the document's text ``digest``, ``item_id``, ``containment``."""
        texts = repartition_if_small(docs.select("text")).select(
            text_digest().alias("digest"), "text"
        )
        items = materialize(self._items(), "items")
        is_short = col("words") < self.shingle_words
        short_items = items.filter(is_short)
        items = items.filter(~is_short)
        index = materialize(self._index(items), "index")
        matches = lookup_sparse(
            self._document_signatures(texts), index, ["hash"], "inner"
        )
        within_depth = col("rank") < col("depth") * col("most_shingles")
        candidates = matches.filter(
            within_depth & (col("most_shingles") >= col("needed"))
        )
        candidates = materialize(
            candidates.select("digest", "item").distinct(), "candidates"
        )
        leaks = self._verified(candidates, texts, items)
        if lengths := sorted(
            row.words for row in short_items.select("words").distinct().collect()
        ):
            leaks = leaks.union(_find_exact_leaks(texts, short_items, lengths))
        return materialize(leaks, "leaks")

    def _items(self) -> DataFrame:
        """Return each distinct ``item`` with its ``shingles``.

        ``words`` is the shingle length, and ``needed`` is the minimum shingle overlap for a leak.
        """
        deduplicated = self.benchmark.groupBy("text").agg(
            F.min("item_id").alias("item_id")
        )
        items = deduplicated.select(
            text_digest().alias("item"), "item_id", self._shingles()
        )
        min_overlap = ceil(F.round(F.size("shingles") * self.threshold, 9))
        num_words = F.size(split(get("shingles", 0), " "))
        return items.withColumns({"needed": min_overlap, "words": num_words}).filter(
            col("needed") > 0
        )

    def _index(self, items: DataFrame) -> DataFrame:
        """Index the item signatures. ``depth`` is the fraction of a document's hashes to search."""
        postings = items.select("item", "needed", explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(count("*").alias("uses"))
        postings = lookup(
            postings, frequencies.filter(col("uses") > TEMPLATE_ITEMS), ["shingle"]
        )
        parts = shingle_parts(split("shingle", " "), lit(0), self.shingle_words)
        item_window = Window.partitionBy("item")
        ranked = postings.withColumn("hash", xxhash64(*parts)).withColumns(
            {
                "place": row_number().over(
                    item_window.orderBy(isnotnull("uses"), "hash")
                ),
                "spare": count("*").over(item_window) - col("needed"),
                "shared": greatest(
                    col("needed") - count("uses").over(item_window), lit(1)
                ),
            }
        )
        min_shared = _partition_bound(floor(_size_scale("shared")))
        depth = 1 - F.pow(lit(self.miss_rate), 1 / min_shared)
        signatures = ranked.filter(col("place") <= col("spare") + 1)
        return signatures.select("hash", "item", "needed", depth.alias("depth"))

    def _document_signatures(self, texts: DataFrame) -> DataFrame:
        """Return each text's ranked hashes and its size partition's limit, ``most_shingles``."""

        def hash_shingles(words: Column) -> Column:
            return transform(
                shingle_starts(words, self.shingle_words),
                lambda start: xxhash64(
                    *shingle_parts(words, start, self.shingle_words)
                ),
            )

        sorted_hashes = sort_array(
            array_distinct(let(normalized_words("text"), hash_shingles))
        )
        max_shingles = _partition_bound(ceil(_size_scale(F.size("hashes"))))
        signatures = texts.select("digest", sorted_hashes.alias("hashes")).withColumn(
            "most_shingles", max_shingles
        )
        ranked_hashes = posexplode_outer("hashes").alias("rank", "hash")
        return signatures.select("digest", "most_shingles", ranked_hashes)

    def _verified(
        self, candidates: DataFrame, texts: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Compute each candidate pair's exact overlap and keep those that meet the threshold."""
        candidate_docs = Dimension(
            candidates.select("digest").distinct(), ["digest"]
        ).sift(texts)
        doc_shingles = candidate_docs.select(
            "digest", explode_outer(self._shingles()).alias("shingle")
        )
        item_shingles = items.select(explode("shingles").alias("shingle")).distinct()
        doc_shingles = lookup_sparse(
            doc_shingles, item_shingles, ["shingle"], "semi"
        ).distinct()
        pair_cols = ["digest", "item", "item_id", "needed"]
        pair_shingles = lookup(candidates, items, ["item"], "inner").select(
            *pair_cols,
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        counts = (
            pair_shingles.join(doc_shingles, ["digest", "shingle"])
            .groupBy(*pair_cols, "size")
            .count()
        )
        containment = (col("count") / col("size")).alias("containment")
        leaks = counts.filter(col("count") >= col("needed"))
        return leaks.select("digest", "item_id", containment)

    def _shingles(self) -> Column:
        def build_shingles(words: Column) -> Column:
            starts = shingle_starts(words, self.shingle_words)
            return transform(
                starts, lambda start: shingle(words, start, self.shingle_words)
            )

        return array_distinct(let(normalized_words("text"), build_shingles)).alias(
            "shingles"
        )


def _find_exact_leaks(
    texts: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Match single-shingle items of the given ``lengths`` exactly, with no false negatives."""

    def build_ngrams(words: Column, length: int) -> Column:
        starts = shingle_starts(words, length)
        return transform(starts, lambda start: shingle(words, start, length))

    ngrams = let(
        normalized_words("text"),
        lambda words: concat(*(build_ngrams(words, n) for n in lengths)),
    )
    doc_shingles = texts.select("digest", explode_outer(ngrams).alias("shingle"))
    item_shingles = items.select("item_id", get("shingles", 0).alias("shingle"))
    doc_shingles = lookup_sparse(
        doc_shingles, item_shingles.select("shingle").distinct(), ["shingle"], "semi"
    ).distinct()
    leaks = lookup(
        materialize(doc_shingles, "held"), item_shingles, ["shingle"], "inner"
    )
    return leaks.select("digest", "item_id", lit(1.0).alias("containment"))


def _size_scale(size: Column | str) -> Column:
    """Map a size to a log scale on which partition boundaries are integers."""
    return log2(size) * _PARTITIONS_PER_DOUBLING


def _partition_bound(boundary_index: Column) -> Column:
    return F.pow(lit(2.0), boundary_index / _PARTITIONS_PER_DOUBLING)

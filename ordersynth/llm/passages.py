"""Encode texts as word ids, with a vocabulary of any size.

A passage is a batch of consecutive whole texts. Frequent words are resolved against the broadcast
vocabulary. The remaining words are deduplicated per passage and looked up in the sharded table of
stored words, so no word becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from ordersynth.llm import ngram_blocks
from ordersynth.llm.batches import Tokens, iter_text_slices
from ordersynth.llm.kneser_ney import END, FIRST_WORD, START, UNKNOWN, Vocabulary
from ordersynth.llm.ngram_blocks import (
    Block,
    map_shards,
    merge_count_blocks,
    pack,
    unpack,
)
from ordersynth.operators.sizing import estimate_task_count
from ordersynth.sources.scratch import ScratchTable

type Batches = Iterator[pa.RecordBatch]

_PASSAGE_FIELDS = ("keys", "lengths", "ids", "unlisted", "found")
_PASSAGE_SCHEMA = ", ".join(f"{name} binary" for name in _PASSAGE_FIELDS)


@dataclass(frozen=True)
class Passage:
    """A batch of encoded texts: their ``keys``, ``lengths`` and broadcast-vocabulary token ``ids``.

    For each token missing from the broadcast vocabulary, ``unlisted`` holds its hash and ``found``
    holds its count in the stored-word table, or 0 if it is missing there too.
    """

    keys: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    unlisted: np.ndarray
    found: np.ndarray

    def trigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams and the index of the text each one belongs to.

        There is one trigram per token, plus one for the end of each non-empty text.
        """
        ids, non_empty = self.ids.copy(), self.lengths > 0
        ids[ids == UNKNOWN] = np.where(self.found > 0, self.unlisted, UNKNOWN)
        sizes = self.lengths + non_empty
        start_offsets = (np.cumsum(sizes) - sizes)[non_empty]
        grams = np.empty((3, sizes.sum()), np.int64)
        grams[2] = np.insert(ids, np.cumsum(self.lengths)[non_empty], END)
        for position in (1, 0):
            grams[position, 1:] = grams[position + 1, :-1]
            grams[position, start_offsets] = START
        return grams, np.repeat(np.arange(len(sizes)), sizes)


def lookup_stored_words(
    texts: DataFrame, vocabulary: Vocabulary, stored_counts: DataFrame
) -> DataFrame:
    """Join a DataFrame of ``key`` and ``text`` to the count blocks of the stored words.

    Read the result with :func:`passages`. If the whole vocabulary is broadcast, ``texts`` is
    returned unchanged.
    """
    if not vocabulary.stored_words:
        return texts
    packed = texts.mapInArrow(partial(_pack_passages, vocabulary), _PASSAGE_SCHEMA)
    table = ScratchTable(
        packed.withColumn("passage", monotonically_increasing_id()), "passages"
    )
    requests = table.rows.select("passage", "unlisted").mapInArrow(
        partial(_build_lookup_requests, vocabulary.word_shards),
        "shard long, passage long, words binary",
    )
    responses = map_shards(
        stored_counts.unionByName(requests, True),
        vocabulary.word_shards,
        _serve_lookup_requests,
        "passage long, words binary, counts binary",
        order_by=["passage"],
    )
    num_tasks = estimate_task_count(table.rows)
    blocks = table.rows.unionByName(responses, True)
    blocks = blocks.withColumn("shard", pmod(xxhash64("passage"), lit(num_tasks)))
    table.replace(
        map_shards(
            blocks,
            num_tasks,
            _merge_lookup_responses,
            _PASSAGE_SCHEMA,
            order_by=["passage"],
        )
    )
    return table.rows


def passages(vocabulary: Vocabulary, batches: Batches) -> Iterator[Passage]:
    """Yield passages from Arrow batches of either raw texts or packed passages."""
    for batch in batches:
        if "text" not in batch.schema.names:
            for packed in ngram_blocks.iter_blocks([batch]):
                yield Passage(*(unpack(packed[name]) for name in _PASSAGE_FIELDS))
            continue
        for row_slice in iter_text_slices(batch["text"]):
            tokens = Tokens(batch["text"][row_slice], punctuation=True)
            hashes = tokens.hashes()
            ids = vocabulary.words.get_indexer(hashes) + FIRST_WORD
            keys = batch["key"][row_slice].to_numpy()
            unmatched_hashes = hashes[ids == UNKNOWN]
            yield Passage(
                keys,
                tokens.counts,
                ids,
                unmatched_hashes,
                np.zeros_like(unmatched_hashes),
            )


def _pack_passages(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for passage in passages(vocabulary, batches):
        yield ngram_blocks.block(
            **{name: pack(getattr(passage, name)) for name in _PASSAGE_FIELDS}
        )


def _build_lookup_requests(shards: int, batches: Batches) -> Batches:
    for packed in ngram_blocks.iter_blocks(batches):
        words = np.unique(unpack(packed["unlisted"]))
        for shard, indices in ngram_blocks.members(words % shards):
            yield ngram_blocks.block(
                shard=shard, passage=packed["passage"], words=pack(words[indices])
            )


def _serve_lookup_requests(blocks: Iterator[Block]) -> Batches:
    """Load a shard's word counts, which sort first on their null passage id, then serve lookups."""
    word_index = pd.Index([], np.int64)
    counts = np.zeros(0, np.int64)
    for passage_id, group in groupby(blocks, itemgetter("passage")):
        if passage_id is None:
            words, counts = merge_count_blocks(group)
            word_index = pd.Index(words)
            continue
        words = unpack(next(group)["words"])
        indices = word_index.get_indexer(words)
        if (is_match := indices >= 0).any():
            yield ngram_blocks.block(
                passage=passage_id,
                words=pack(words[is_match]),
                counts=pack(counts[indices[is_match]]),
            )


def _merge_lookup_responses(blocks: Iterator[Block]) -> Batches:
    """Yield each packed passage with ``found`` populated from its lookup responses."""
    for _, group in groupby(blocks, itemgetter("passage")):
        packed, *responses = sorted(group, key=lambda block: block["ids"] is None)
        words, inverse_indices = np.unique(
            unpack(packed["unlisted"]), return_inverse=True
        )
        counts = np.zeros_like(words)
        for response in responses:
            counts[words.searchsorted(unpack(response["words"]))] = unpack(
                response["counts"]
            )
        packed["found"] = pack(counts[inverse_indices])
        yield ngram_blocks.block(**{name: packed[name] for name in _PASSAGE_FIELDS})

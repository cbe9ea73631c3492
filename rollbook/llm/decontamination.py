"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import expand_ranges, lengths_to_offsets, is_run_start
from rollbook.llm.batches import make_batch_udf
from rollbook.llm.rows import pack_rows, packed_text, unpack_rows
from rollbook.llm.suffix_arrays import SuffixArray
from rollbook.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from rollbook.sources.workspace import stage

MIN_MATCH_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20
BLOCKS_PER_PASS = 8

_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_SEARCH_RESULT_SCHEMA = (
    "n_words BIGINT, "
    "matches ARRAY<STRUCT<start: BIGINT, length: BIGINT, item_id: STRING, item_start: BIGINT>>"
)
_COVERED_WORDS_SQL = """aggregate(
    matches, named_struct('covered', 0L, 'reach', 0L),
    (done, m) -> named_struct(
        'covered', done.covered + greatest(m.start + m.length - greatest(m.start, done.reach), 0),
        'reach', greatest(m.start + m.length, done.reach)),
    done -> done.covered)"""


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    least_words: int = MIN_MATCH_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Add each document's exact ``matches`` against a benchmark of ``item_id`` and ``text`` rows.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. A
    match has at least ``least_words`` words, or covers the whole of a shorter item. It holds its
    ``start`` and ``length`` in the document's words, the ``item_id`` as a string, and its
    ``item_start``. Matches contained in a longer match of the same item are dropped, and ties go to
    the earliest position in the item. Also adds ``n_words``, ``n_hit`` (words covered by any match)
    and ``longest_match``. Input columns with these names are replaced.

    Null and empty texts have no words or matches, and an empty benchmark matches nothing. A text
    larger than ``shard_bytes`` gets its own shard. Duplicate documents are preserved, while
    benchmark items are deduplicated. An item without an id matches with a null id. Empty input
    gives empty output.

    The benchmark is sized and broadcast in blocks of about ``block_bytes``. A task holds up to
    ``blocks_per_pass`` blocks and searches for all of them in each suffix array it builds.
    Additional blocks require more passes over the documents but do not change the result.
    """
    block_batches = _batch_blocks(
        _broadcast_blocks(benchmark, block_bytes), blocks_per_pass
    )
    search_result = _search_blocks(
        docs[text_col], next(block_batches), least_words, shard_bytes
    )
    docs = docs.withColumns(
        {"n_words": search_result["n_words"], "matches": search_result["matches"]}
    )
    for blocks in block_batches:
        docs = stage(docs, "benchmark-matches")
        search_result = _search_blocks(docs[text_col], blocks, least_words, shard_bytes)
        docs = docs.withColumn("matches", F.concat("matches", search_result["matches"]))
    return docs.withColumn("matches", F.sort_array("matches")).withColumns(
        {
            "n_hit": F.expr(_COVERED_WORDS_SQL),
            "longest_match": F.expr("coalesce(array_max(matches.length), 0L)"),
        }
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    least_words: int = MIN_MATCH_WORDS,
) -> DataFrame:
    """Return the rows for which ``with_benchmark_matches`` finds no matches, unchanged."""
    packed_df = pack_rows(docs).select("row", packed_text(text_col))
    annotated_df = with_benchmark_matches(packed_df, benchmark, least_words=least_words)
    return unpack_rows(annotated_df.where("size(matches) = 0").select("row"))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Items encoded as one array of word codes, each terminated by -1. Item i has ``counts[i]`` words."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(ids: pa.Array, texts: pa.Array) -> _BenchmarkBlock:
        words = _tokenise_words(texts)
        codes = np.insert(words.codes, lengths_to_offsets(words.counts)[1:], -1)
        return _BenchmarkBlock(ids, words.vocabulary, codes, words.counts)


def _broadcast_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast[_BenchmarkBlock]]:
    """Lazily collect and broadcast the benchmark in blocks, always yielding at least one."""
    items_df = benchmark.selectExpr(
        "CAST(item_id AS STRING)", "CAST(text AS STRING)"
    ).distinct()
    n_bytes = items_df.selectExpr(
        "sum(16 + octet_length(concat_ws('', item_id, text)))"
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    items_df = items_df.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {n_blocks}) AS block"
    )
    if n_blocks > 1:
        items_df = stage(
            items_df.repartition("block").sortWithinPartitions("block"), "benchmark"
        )
    for block_index in range(n_blocks):
        block = items_df.where(f"block = {block_index}").drop("block").toArrow()
        ids, texts = (column.combine_chunks() for column in block.columns)
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock.of(ids, texts)
        )


def _batch_blocks(
    blocks: Iterator[Broadcast[_BenchmarkBlock]], batch_size: int
) -> Iterator[list[Broadcast[_BenchmarkBlock]]]:
    while batch := list(islice(blocks, batch_size)):
        yield batch


def _tokenise_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


def _search_blocks(
    text: Column,
    blocks: Sequence[Broadcast[_BenchmarkBlock]],
    least_words: int,
    shard_bytes: int,
) -> Column:
    def process_shard(texts: pa.Array) -> pa.StructArray:
        return _search_shard(texts, [block.value for block in blocks], least_words)

    return make_batch_udf(process_shard, _SEARCH_RESULT_SCHEMA, shard_bytes)(
        text.cast("string")
    )


def _search_shard(
    texts: pa.Array, blocks: Sequence[_BenchmarkBlock], least_words: int
) -> pa.StructArray:
    words = _tokenise_words(texts)
    # End each document with a unique sentinel so comparisons never cross document boundaries.
    sentinels = len(words.vocabulary) + np.arange(len(texts))
    suffix_array = SuffixArray(
        np.insert(words.codes, lengths_to_offsets(words.counts)[1:], sentinels)
    )
    block_matches = (
        _find_block_matches(suffix_array, words.vocabulary, block, least_words)
        for block in blocks
    )
    match_table = pa.concat_tables(block_matches).sort_by("start")
    start, *other_columns = (
        match_table[name].combine_chunks() for name in _MATCH_FIELDS
    )

    start = start.to_numpy()
    doc_starts = lengths_to_offsets(words.counts + 1)
    doc_index = np.searchsorted(doc_starts, start, side="right") - 1
    matches = pa.StructArray.from_arrays(
        [start - doc_starts[doc_index], *other_columns], _MATCH_FIELDS
    )
    matches_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(start, doc_starts), matches
    )
    return pa.StructArray.from_arrays(
        [words.counts, matches_by_doc], ["n_words", "matches"]
    )


def _find_block_matches(
    suffix_array: SuffixArray,
    vocabulary: pa.Array,
    block: _BenchmarkBlock,
    least_words: int,
) -> pa.Table:
    """Return the matches for a block's items, with ``start`` offsets relative to the shard."""
    shard_codes = pc.index_in(block.vocabulary, vocabulary).fill_null(-1).to_numpy()
    query = np.append(shard_codes, np.int32(-1))[block.codes]
    item_starts = lengths_to_offsets(block.counts + 1)[:-1]
    min_lengths = np.clip(block.counts, 1, least_words)
    item_index, starts = expand_ranges(
        item_starts, item_starts + block.counts - min_lengths + 1
    )
    query_start, start, length = suffix_array.maximal_matches(
        query, starts, min_lengths[item_index]
    )

    item_index = np.searchsorted(item_starts, query_start, side="right") - 1
    order = np.lexsort([query_start, -length, start, item_index])
    running_max_end = np.maximum.accumulate(
        (item_index * len(suffix_array.text) + start + length)[order]
    )
    maximal_indices = order[is_run_start(running_max_end)]
    item_index, query_start, start, length = (
        a[maximal_indices] for a in (item_index, query_start, start, length)
    )
    item_start = query_start - item_starts[item_index]
    return pa.table(
        [start, length, block.ids.take(item_index), item_start], _MATCH_FIELDS
    )

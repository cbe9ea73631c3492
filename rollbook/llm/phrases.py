"""Mine all frequent phrases in a corpus, with exact counts, by sampling and verification.

Follows Toivonen, "Sampling Large Databases for Association Rules" (1996). Mining a sample at a
lowered support threshold generates candidate phrases. Their negative border consists of all other
words, and all other phrases whose prefix and suffix (one word shorter) are both candidates. A full
pass over the corpus counts the candidates and the border exactly. If nothing on the border is
frequent, nothing beyond it can be. Otherwise the frequent phrases become the candidates, and
another pass counts the new phrases on their border, repeating until that condition holds.

The border is never materialized: tasks detect it while scanning. Candidates are stored in a Bloom
filter, whose false positives only add a few candidates and cannot change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, is_run_start
from rollbook.llm.batches import iter_chunks, sum_counts_by
from rollbook.llm.words import hash_texts, split_clauses
from rollbook.sources.workspace import stage

UNKNOWN_LANGUAGE = "und"
# Phrases never span a clause delimiter (STOPS).
STOPS, SPACES = b".,;:!?\n\v\f\r", b" \t"

_PACKED_COUNTS_SCHEMA = (
    "lang STRING, bucket BIGINT, phrases STRING, counts ARRAY<BIGINT>"
)
_COUNTS_SCHEMA = "lang STRING, phrase STRING, n BIGINT"
# Phrases are hash-partitioned into this many buckets, recursively, until there is one bucket per
# _BYTES_PER_BUCKET bytes of text.
_FAN_OUT = 256
_BYTES_PER_BUCKET = 4 << 20
_MAX_UNMERGED_COUNTS = 1_000_000
_PHRASES_PER_FILTER_WORD = 8
_BITS_PER_PHRASE = 4


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and tuning settings for frequent phrase mining.

    The last three fields affect performance only. ``sample_share`` is the fraction of texts sampled,
    and ``lowered_to`` scales down the sample's proportional support threshold. Each Bloom filter is
    capped at ``most_filter_words`` 64-bit words, regardless of the number of candidates.
    """

    least_count: int = 10
    most_words: int = 3
    sample_share: float = 0.2
    lowered_to: float = 0.8
    most_filter_words: int = 1 << 23

    def __post_init__(self) -> None:
        if self.least_count < 1 or self.most_words < 2:
            raise ValueError(
                "a phrase must occur at least once and may have two words or more"
            )


def mine_frequent_phrases(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return frequent words and phrases per language: ``lang``, ``phrase``, ``n_words`` and ``n``.

    ASCII letters are lowercased, words are joined by single spaces, and occurrences may overlap.
    The empty phrase holds the total word count. A null language becomes ``UNKNOWN_LANGUAGE`` and
    null text is treated as empty. Texts are never truncated, duplicate rows are each counted, other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        docs[text_col].cast("string").alias("text"),
        F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
            "lang"
        ),
    )
    sample = texts.where(
        F.pmod(F.xxhash64("text"), 1 << 20) < config.sample_share * (1 << 20)
    )
    sample_threshold = math.ceil(
        config.lowered_to * config.sample_share * config.least_count
    )
    n_buckets = (
        texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // _BYTES_PER_BUCKET
    # Skip maximum-length phrases here: they are counted whenever their subphrases are candidates.
    candidates = _counted(
        sample, [], config.most_words - 1, sample_threshold, n_buckets
    )
    is_subphrase = F.col("n_words").between(1, config.most_words - 1)

    bloom_filters, results = [], []
    while True:
        bloom_filters.append(
            _build_bloom_filter(candidates.where(is_subphrase), config)
        )
        results.append(
            _counted(
                texts, bloom_filters, config.most_words, config.least_count, n_buckets
            )
        )
        missed_phrases = (
            results[-1].where(is_subphrase).join(candidates, ["lang", "phrase"], "anti")
        )
        candidates = reduce(DataFrame.union, results)
        if missed_phrases.isEmpty():
            return candidates


class _Clauses:
    """Tokenized texts in one language. Phrases are addressed by their first word's position."""

    def __init__(self, lang: str, texts: pa.Array) -> None:
        self.lang = lang
        self.words = split_clauses(pc.ascii_lower(texts), STOPS, SPACES)
        lang_hash = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self._hashes = hash_texts(self.words.vocabulary) ^ lang_hash
        is_clause_start = np.zeros(len(self) + 1, bool)
        is_clause_start[lengths_to_offsets(self.words.counts)] = True
        self._goes_on = ~is_clause_start[1:]

    def __len__(self) -> int:
        return len(self.words.codes)

    def codes(self, positions: np.ndarray, n_words: int) -> list[np.ndarray]:
        """Return the word codes of the phrases at ``positions``, one array per word offset."""
        return [self.words.codes[positions + offset] for offset in range(n_words)]

    def hashes(self, codes: Iterable[np.ndarray]) -> np.ndarray:
        hashes = (self._hashes[word_codes] for word_codes in codes)
        return mix64(reduce(lambda acc, x: acc * GOLDEN_GAMMA + x, hashes))

    def extended(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions where two consecutive phrases form a phrase one word longer."""
        return positions[:-1][(np.diff(positions) == 1) & self._goes_on[positions[:-1]]]

    def within_border(
        self, bloom_filter: np.ndarray | None, most_words: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate and border phrase positions by length, or all positions if unfiltered."""
        positions = np.arange(len(self))
        yield positions
        for n_words in range(1, most_words):
            if bloom_filter is not None:
                word_index, mask = _get_bloom_filter_bits(
                    self.hashes(self.codes(positions, n_words)), len(bloom_filter)
                )
                positions = positions[bloom_filter[word_index] & mask == mask]
            positions = self.extended(positions)
            yield positions

    def parcels(self, positions: np.ndarray, n_words: int) -> pa.RecordBatch:
        """Count the distinct phrases at ``positions``, decode them and pack them by bucket."""
        names = list(map(str, range(n_words)))
        grouped = pa.table(self.codes(positions, n_words), names).group_by(
            names, use_threads=False
        )
        counts = grouped.aggregate([([], "count_all")])
        codes = [counts[name].to_numpy() for name in names]
        vocabulary = self.words.vocabulary.view(pa.large_string()).cast(pa.string())
        phrases = pc.binary_join_element_wise(*map(vocabulary.take, codes), " ")
        phrase_counts = pa.table({"phrase": phrases, "n": counts["count_all"]})
        return _pack_counts_by_bucket(phrase_counts, self.hashes(codes), self.lang)

    def word_total(self) -> pa.RecordBatch:
        """Return the total word count, packed as the count of the empty phrase."""
        phrase_counts = pa.table({"phrase": [""], "n": [len(self)]})
        return _pack_counts_by_bucket(phrase_counts, np.zeros(1, np.uint64), self.lang)


def _pack_counts_by_bucket(
    phrase_counts: pa.Table, hashes: np.ndarray, lang: str, bucket: int = 1
) -> pa.RecordBatch:
    """Pack newline-delimited phrases and their counts into one row per sub-bucket of ``bucket``."""
    sub_buckets = (hashes % np.uint64(_FAN_OUT)).astype(np.uint16)
    order = np.argsort(sub_buckets, kind="stable")
    offsets = np.append(np.flatnonzero(is_run_start(sub_buckets[order])), len(order))
    phrases, counts = (
        pa.ListArray.from_arrays(offsets, column.combine_chunks())
        for column in phrase_counts.take(order)
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(counts)),
            "bucket": bucket * _FAN_OUT
            + sub_buckets[order[offsets[:-1]]].astype(np.int64),
            "phrases": pc.binary_join(phrases, "\n"),
            "counts": counts,
        }
    )


def _merge_packed_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    partial_counts = []
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
        partial_counts.append(
            pa.table({"phrase": phrases, "n": batch["counts"].flatten()})
        )
        if sum(map(len, partial_counts[1:])) >= _MAX_UNMERGED_COUNTS:
            partial_counts = [sum_counts_by("phrase", partial_counts)]
    return sum_counts_by("phrase", partial_counts)


def _iter_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[_Clauses]:
    for batch in batches:
        texts, languages = batch.sort_by("lang").columns
        start = 0
        for lang, count in zip(*pc.value_counts(languages).flatten(), strict=True):
            for (chunk,) in iter_chunks([texts.slice(start, count.as_py())]):
                yield _Clauses(lang.as_py(), chunk)
            start += count.as_py()


def _counted(
    texts: DataFrame,
    bloom_filters: Sequence[Broadcast],
    most_words: int,
    least: int,
    n_buckets: int,
) -> DataFrame:
    """Count, in one pass, the frequent phrases within the latest filter's border but no earlier one.

    Tasks pre-aggregate each chunk of text before the shuffle, so no phrase becomes a hot key. Most
    border phrases are rare, and per-row overhead would exceed the size of the phrase itself. Counts
    are therefore shuffled in packed rows, and each task aggregates one bounded bucket at a time.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in bloom_filters] or [None]
        for clauses in _iter_clauses(batches):
            if len(filters) == 1:
                yield clauses.word_total()
            by_length = zip(
                *(clauses.within_border(f, most_words) for f in filters), strict=True
            )
            for n_words, (*previous_passes, positions) in enumerate(by_length, 1):
                is_new = np.ones(len(clauses), bool)
                for counted_positions in previous_passes:
                    is_new[counted_positions] = False
                yield clauses.parcels(positions[is_new[positions]], n_words)

    def split_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _merge_packed_counts(batches)
        lang = key[0].as_py()
        bucket = key[1].as_py()
        yield _pack_counts_by_bucket(
            counts,
            mix64(hash_texts(counts["phrase"]) + np.uint64(bucket)),
            lang,
            bucket,
        )

    def aggregate_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _merge_packed_counts(batches)
        frequent = counts.filter(pc.greater_equal(counts["n"], least))
        yield from frequent.add_column(
            0, "lang", pa.repeat(key[0], len(frequent))
        ).to_batches()

    packed_counts = texts.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
    while (n_buckets := math.ceil(n_buckets / _FAN_OUT)) > 1:
        salted_groups = packed_counts.groupBy(
            "lang", "bucket", F.pmod(F.hash("phrases"), n_buckets)
        )
        packed_counts = salted_groups.applyInArrow(split_bucket, _PACKED_COUNTS_SCHEMA)
    buckets = packed_counts.groupBy("lang", "bucket")
    n_words = "IF(phrase = '', 0, size(split(phrase, ' '))) AS n_words"
    frequent = buckets.applyInArrow(aggregate_bucket, _COUNTS_SCHEMA).selectExpr(
        "lang", "phrase", n_words, "n"
    )
    return stage(frequent, "phrases")


def _build_bloom_filter(phrases: DataFrame, config: MiningConfig) -> Broadcast:
    """Build and broadcast a Bloom filter of ``phrases``, which must include their subphrases."""
    size = min(
        phrases.count() // _PHRASES_PER_FILTER_WORD + 1, config.most_filter_words
    )

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clauses in _iter_clauses(batches):
            for n_words, positions in enumerate(
                clauses.within_border(None, config.most_words - 1), 1
            ):
                word_index, mask = _get_bloom_filter_bits(
                    clauses.hashes(clauses.codes(positions, n_words)), size
                )
                yield pa.record_batch(
                    {"word": word_index.astype(np.int32), "bits": mask}
                )

    masks = phrases.select("phrase", "lang").mapInArrow(
        compute_masks, "word INT, bits BIGINT"
    )
    merged = masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter)


def _get_bloom_filter_bits(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's filter word index (from its upper 32 bits) and bit mask in that word."""
    shift = np.uint64(32)
    signed = hashes.view(np.int64)
    mask = reduce(
        np.bitwise_or, (1 << (signed >> 6 * n & 63) for n in range(_BITS_PER_PHRASE))
    )
    return ((hashes >> shift) * np.uint64(size) >> shift).view(np.int64), mask

"""Exact TF-IDF weights of word shingles, without exploding to one row per shingle.

The distinct texts are stored in small chunks. Each chunk pre-aggregates its shingle counts and shuffles them
to hash buckets, which sum them and return totals only for shingles that occur in multiple texts. A very
common shingle therefore reaches its bucket once per chunk, and the many unique ones are never
shuffled back.

Raw document frequencies would down-weight everything that near-duplicates of a heavily copied text share, so
their few edits would dominate. The raw counts are therefore only used to estimate each text's provisional class:
the texts that differ from it in scattered words but not in a whole passage. A second, much smaller shuffle then
counts each class once. Boilerplate keeps a low weight, because every page containing it also has a unique
passage and so forms its own class.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, monotonically_increasing_id

from vigilist.llm.arrays import (
    to_list_array,
    flat,
    list_lengths,
    parent_indices,
    pack_by_address,
    concat_ranges,
    split_batches,
    start_offsets,
)
from vigilist.llm.frames import (
    fingerprint,
    group_count,
    group_by_sized_partitions,
    settle,
)
from vigilist.llm.words import Words, rolling_hashes, window_starts
from vigilist.sources.scratch import unpin

_CHUNK_BYTES = 3 << 20
_BUCKET_BYTES = 6 << 20
_POSTING_BYTES = 12

_COUNTS_SCHEMA = "address bigint, shingle array<bigint>, texts array<double>"
_SHARED_SHINGLES_SCHEMA = (
    "chunk bigint, node bigint, fingerprint binary, class_size double, own_weight double, typicality double, "
    "shingles array<bigint>, times array<bigint>, holders array<double>"
)
_VECTORS_SCHEMA = (
    "node bigint, fingerprint binary, shingles array<bigint>, weights array<double>, "
    "total_weight double, shared_weight double, typicality double, rarest array<struct<shingle: bigint, rest: double>>"
)


class _Shingles(NamedTuple):
    """Dictionary-encoded shingles for a batch of texts."""

    distinct: np.ndarray
    """Sorted distinct shingle hashes."""
    sequence: np.ndarray
    """Every shingle in text order, as an index into ``distinct``."""
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "_Shingles":
        words = Words.of(pc.utf8_lower(texts))
        lengths = np.minimum(words.counts, size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(start_offsets(words.counts), counts),
            np.repeat(lengths, counts),
        )
        return cls(*np.unique(hashes.view(np.int64), return_inverse=True), counts)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, shingle index and term frequency of each distinct (text, shingle) pair."""
        pairs, term_freqs = np.unique(
            parent_indices(self.counts) << 32 | self.sequence, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs

    def class_sizes(self, holders: np.ndarray, passage_length: int) -> np.ndarray:
        """Estimate each text's class size: the minimum over its passages of the highest document frequency in the passage."""
        rolling_max = holders[self.sequence]
        width = 1
        text_idx = parent_indices(self.counts)
        sizes = np.ones(len(self.counts))
        np.maximum.at(sizes, text_idx, rolling_max)
        while step := min(width, passage_length - width):
            rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
            width = width + step
        starts, text_idx = window_starts(self.counts, passage_length)
        np.minimum.at(sizes, text_idx, rolling_max[starts])
        return sizes


def _grouped_suffix_sums(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Compute inclusive suffix sums within each group. ``groups`` must be sorted in ascending order."""
    suffix_sums = np.append(np.cumsum(values[::-1])[::-1], 0)
    return suffix_sums[:-1] - suffix_sums[np.searchsorted(groups, groups, side="right")]


def _chunk_distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate the texts and assign each a ``node`` id and a ``chunk``, identified by the chunk's first node."""

    def assign_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            yield batch.append_column("chunk", pa.repeat(batch["node"][0], len(batch)))

    distinct = docs.select("text").filter(isnotnull("text")).distinct()
    with_ids = distinct.withColumn("node", monotonically_increasing_id())
    return settle(
        with_ids.mapInArrow(assign_chunks, "text string, node bigint, chunk bigint")
    )


def _aggregate_shingle_counts(
    rows: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    threshold: float,
    buckets: int,
) -> DataFrame:
    """Sum the per-chunk shingle counts from ``count_fn`` and route totals above ``threshold`` back to their chunks."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["chunk"].unique():
                distinct, counts = count_fn(
                    batch.filter(pc.equal(batch["chunk"], chunk))
                )
                packed = pack_by_address(
                    distinct % buckets, shingle=distinct, texts=counts.astype(float)
                )
                yield packed.append_column("chunk", pa.repeat(chunk, len(packed)))

    def sum_counts(table: pa.Table) -> pa.Table:
        hashes = flat(table["shingle"])
        _, inverse = np.unique(hashes, return_inverse=True)
        sums = np.bincount(inverse, flat(table["texts"]))[inverse]
        source_chunk = np.repeat(
            table["chunk"].to_numpy(), list_lengths(table["shingle"])
        )
        above_threshold = sums > threshold
        return pa.Table.from_batches(
            [
                pack_by_address(
                    source_chunk[above_threshold],
                    shingle=hashes[above_threshold],
                    texts=sums[above_threshold],
                )
            ]
        )

    partial_counts = rows.mapInArrow(
        emit_partial_counts, f"{_COUNTS_SCHEMA}, chunk bigint"
    )
    return settle(
        group_by_sized_partitions(
            partial_counts, "address", buckets, _BUCKET_BYTES
        ).applyInArrow(sum_counts, _COUNTS_SCHEMA)
    )


def _lookup_totals(
    distinct: np.ndarray, totals: pa.Table, default: float
) -> np.ndarray:
    sums = np.full(len(distinct), default)
    sums[np.searchsorted(distinct, flat(totals["shingle"]))] = flat(totals["texts"])
    return sums


def _map_chunks_with_totals(
    rows: DataFrame,
    totals: DataFrame,
    buckets: int,
    map_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each chunk cogrouped with its totals, pin the result and unpin ``totals``."""
    chunks = group_by_sized_partitions(rows, "chunk", buckets, _BUCKET_BYTES)
    result = settle(
        chunks.cogroup(
            group_by_sized_partitions(totals, "address", buckets, _BUCKET_BYTES)
        ).applyInArrow(map_fn, schema)
    )
    unpin(totals)
    return result


def _find_overlapping_texts(
    texts: DataFrame, size: int, passage_length: int, min_shared: float
) -> DataFrame:
    """Return the shared shingles of texts that have a class size above 1 or may share enough weight to be linked."""
    buckets = group_count(texts, _BUCKET_BYTES)

    def count_doc_freqs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles = _Shingles.of(batch["text"], size)
        return shingles.distinct, np.bincount(shingles.postings()[1])

    def select_candidates(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        shingles = _Shingles.of(chunk["text"].combine_chunks(), size)
        counts, (text_idx, shingle_idx, term_freqs) = (
            _lookup_totals(shingles.distinct, totals, 1.0),
            shingles.postings(),
        )
        doc_freqs = counts[shingle_idx]
        class_size = shingles.class_sizes(counts, passage_length)
        weights = 1 + np.log(term_freqs)

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_idx, values, len(chunk)).astype(float)

        # Unshared shingles have the highest IDF, so applying IDF can only reduce a text's shared fraction.
        total_weight = sum_per_text(weights)
        unique_weight = sum_per_text(weights * (doc_freqs == 1))
        is_candidate = (class_size > 1) | (
            (total_weight > 0)
            & (total_weight - unique_weight >= min_shared * total_weight)
        )
        shared_mask = (doc_freqs > 1) & is_candidate[text_idx]
        list_columns = {
            "shingles": shingles.distinct[shingle_idx[shared_mask]],
            "times": term_freqs[shared_mask],
            "holders": doc_freqs[shared_mask],
        }
        return pa.table(
            {
                **{name: chunk[name] for name in ("chunk", "node", "fingerprint")},
                "class_size": class_size,
                "own_weight": unique_weight,
                "typicality": sum_per_text(doc_freqs - 1)
                / np.sqrt(np.maximum(sum_per_text(None), 1)),
                **{
                    name: to_list_array(sum_per_text(shared_mask).astype(int), values)
                    for name, values in list_columns.items()
                },
            }
        ).filter(is_candidate)

    totals = _aggregate_shingle_counts(
        texts.select("chunk", "text"), count_doc_freqs, 1, buckets
    )
    return _map_chunks_with_totals(
        texts.withColumn("fingerprint", fingerprint("text")),
        totals,
        buckets,
        select_candidates,
        _SHARED_SHINGLES_SCHEMA,
    )


def _compute_excess_counts(sharing: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Compute how much these texts overcount each shingle's document frequency, given that each class should count once."""
    distinct, inverse = np.unique(flat(sharing["shingles"]), return_inverse=True)
    excess = np.repeat(
        1 - 1 / sharing["class_size"].to_numpy(), list_lengths(sharing["shingles"])
    )
    return distinct, np.bincount(inverse, excess)


def build_shingle_vectors(
    docs: DataFrame, size: int, passage_length: int, min_shared: float
) -> DataFrame:
    """Build and pin TF-IDF vectors for the distinct texts that share at least ``min_shared`` of their weight with others.

    A shingle is ``size`` consecutive lower-cased words, and a passage is ``passage_length`` consecutive shingles;
    both are capped at the length of the text. A passage's document frequency is that of its most common shingle,
    and the minimum over a text's passages is the size of its provisional class. A shingle's ``frequency`` is the
    sum of ``1 / class size`` over the texts containing it, with a minimum of 1. In a text where it occurs ``n``
    times, its weight is ``(1 + ln(n)) * (1 + ln(distinct texts / frequency))``.

    A text is identified by its ``fingerprint`` and by a bigint ``node``. All its shingles count towards
    ``total_weight``, but only shared ones can be part of an intersection, so only those are listed in
    ``shingles`` and ``weights``, which sum to ``shared_weight``. ``rarest`` lists them rarest first, each with
    the inclusive suffix sum of the weights as ``rest``, while that is at least ``min_shared`` of the total.
    ``typicality`` increases with the text's summed cosine similarity to all other texts.
    """
    texts = _chunk_distinct_texts(docs)
    text_count = texts.count()
    candidates = _find_overlapping_texts(texts, size, passage_length, min_shared)
    unpin(texts)

    def compute_weights(chunk: pa.Table, excess_counts: pa.Table) -> pa.Table:
        hashes = flat(chunk["shingles"])
        doc_freqs = flat(chunk["holders"])
        text_idx = parent_indices(list_lengths(chunk["holders"]))
        distinct, inverse = np.unique(hashes, return_inverse=True)
        frequency = np.maximum(
            doc_freqs - _lookup_totals(distinct, excess_counts, 0.0)[inverse], 1
        )
        weights = (1 + np.log(flat(chunk["times"]))) * (
            1 + np.log(text_count / frequency)
        )
        shared_weight = np.bincount(text_idx, weights)
        total_weight = shared_weight + chunk["own_weight"].to_numpy() * (
            1 + np.log(text_count)
        )

        order = np.lexsort((doc_freqs, text_idx))
        suffix_weights = _grouped_suffix_sums(weights[order], text_idx)
        in_prefix = suffix_weights >= min_shared * total_weight[text_idx]
        rarest = pa.StructArray.from_arrays(
            [hashes[order[in_prefix]], suffix_weights[in_prefix]], ["shingle", "rest"]
        )
        return pa.table(
            {
                **{name: chunk[name] for name in ("node", "fingerprint", "shingles")},
                "weights": to_list_array(np.bincount(text_idx), weights),
                "total_weight": total_weight,
                "shared_weight": shared_weight,
                "typicality": chunk["typicality"],
                "rarest": to_list_array(
                    np.bincount(text_idx[in_prefix], minlength=len(chunk)), rarest
                ),
            }
        ).filter(shared_weight >= min_shared * total_weight)

    posting_count = candidates.agg(F.sum(F.size("times"))).first()[0] or 0
    buckets = max(
        posting_count * _POSTING_BYTES // _BUCKET_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    excess_counts = _aggregate_shingle_counts(
        candidates.select("chunk", "class_size", "shingles"),
        _compute_excess_counts,
        0,
        buckets,
    )
    vectors = _map_chunks_with_totals(
        candidates, excess_counts, buckets, compute_weights, _VECTORS_SCHEMA
    )
    unpin(candidates)
    return vectors

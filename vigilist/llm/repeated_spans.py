"""Substring deduplication: remove every passage that already occurs earlier in the corpus.

Each window of words gets two independent Rabin-Karp hashes. One partitions the windows into buckets,
whose number grows with the corpus; the other identifies them within a bucket. The collision probability
per window therefore stays below 1e-13 at any corpus size. Every occurrence after a window's first is
routed back to its document, where overlapping windows are merged into maximal spans.

Each task first deduplicates the windows within each batch of its texts. This limits skew: a passage shared by
a third of the corpus reaches its bucket only once per batch, and the bucket's task retains only one copy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    isnull,
    lit,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from vigilist.llm.arrays import (
    to_list_array,
    flat,
    pack_by_address,
    run_starts,
    mix64,
    split_batches,
    start_offsets,
)
from vigilist.llm.frames import (
    WORD_PATTERN,
    pack_rows,
    document_key,
    group_count,
    group_by_sized_partitions,
    evaluate_once,
    settle,
    unpack_rows,
)
from vigilist.llm.words import Words, rolling_hashes, window_starts
from vigilist.operators.grouping import find_duplicate_keys
from vigilist.operators.joins import skew_join, union_all
from vigilist.sources.scratch import unpin

_HASHING_BYTES = 3 << 20
_BUCKET_BYTES = 6 << 20
_WINDOWS_BETWEEN_SORTS = 1 << 20
# Tasks that merge repeats are sized assuming that a third of the corpus is duplicated.
_WINDOWS_PER_REPEAT = 3

# A window's position. Sorting by these columns puts earlier windows first.
_POSITION_COLUMNS = ("doc_rank", "text_tag", "start")
_OCCURRENCE_COLUMNS = ("hash", *_POSITION_COLUMNS)
_POSITIONS_SCHEMA = (
    "address bigint, doc_rank array<bigint>, text_tag array<bigint>, start array<int>"
)
_SPANS_TYPE = "array<struct<start: int, stop: int>>"

Windows = dict[str, np.ndarray]


def _add_doc_keys(docs: DataFrame) -> DataFrame:
    """Pack the rows with their document key. Every window carries ``text_tag``, so it is set to 0 where the id is unique."""
    rows = pack_rows(docs, document_key())
    flagged = skew_join(
        rows, settle(find_duplicate_keys(rows, ["doc_rank"])), ["doc_rank"], "left"
    )
    tag = when(isnull("row_count"), 0).otherwise(col("text_tag"))
    return flagged.select("doc_rank", tag.alias("text_tag"), "row")


def _select_windows(windows: Windows, selection: np.ndarray) -> Windows:
    return {name: values[selection] for name, values in windows.items()}


def _split_first_and_repeats(windows: Windows) -> tuple[Windows, Windows]:
    """Split windows into each hash's first occurrence and its repeats. The same position in duplicate rows counts once."""
    by_hash = np.argsort(windows["hash"])
    hash_counts = np.diff(run_starts(windows["hash"][by_hash]), append=len(by_hash))
    duplicates = by_hash[np.repeat(hash_counts > 1, hash_counts)]
    duplicates = duplicates[
        np.lexsort(
            [windows[name][duplicates] for name in reversed(_OCCURRENCE_COLUMNS)]
        )
    ]
    distinct = duplicates[
        run_starts(*(windows[name][duplicates] for name in _OCCURRENCE_COLUMNS))
    ]
    earliest = run_starts(windows["hash"][distinct])

    is_first = np.ones(len(by_hash), bool)
    is_first[duplicates] = False
    is_first[distinct[earliest]] = True
    return _select_windows(windows, is_first), _select_windows(
        windows, np.sort(np.delete(distinct, earliest))
    )


def _route_to_doc_groups(windows: Windows, groups: int) -> pa.RecordBatch:
    """Pack window positions by document group. Group addresses are negative to distinguish them from buckets."""
    group = mix64((windows["doc_rank"] ^ windows["text_tag"]).view(np.uint64)) % groups
    packed = pack_by_address(
        group, **{name: windows[name] for name in _POSITION_COLUMNS}
    )
    return packed.set_column(0, "address", pa.array(~packed["address"].to_numpy()))


def _hash_windows(
    texts: DataFrame, window: int, buckets: int, bucket_range: range
) -> DataFrame:
    """Hash the windows in ``bucket_range``. Repeats within a batch are routed directly to their document groups."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _HASHING_BYTES):
            words = Words.of(batch["text"])
            starts, text_idx = window_starts(words.counts, window)
            bucket = rolling_hashes(words.hashes(seed=1), starts, window) % buckets
            in_range = (bucket >= bucket_range.start) & (bucket < bucket_range.stop)
            starts = starts[in_range]
            text_idx = text_idx[in_range]
            bucket = bucket[in_range]
            first_occurrences, repeats = _split_first_and_repeats(
                {
                    "bucket": bucket,
                    "doc_rank": batch["doc_rank"].to_numpy()[text_idx],
                    "text_tag": batch["text_tag"].to_numpy()[text_idx],
                    "start": (starts - start_offsets(words.counts)[text_idx]).astype(
                        np.int32
                    ),
                    "hash": rolling_hashes(words.hashes(seed=2), starts, window).view(
                        np.int64
                    ),
                }
            )
            yield pack_by_address(first_occurrences.pop("bucket"), **first_occurrences)
            routed = _route_to_doc_groups(repeats, buckets)
            yield routed.append_column(
                "hash", pa.nulls(len(routed), pa.list_(pa.int64()))
            )

    # Sort so that a retried task produces the same batches; otherwise it would route some windows differently.
    return texts.sortWithinPartitions("doc_rank", "text_tag").mapInArrow(
        hash_partition, f"{_POSITIONS_SCHEMA}, hash array<bigint>"
    )


def _find_repeat_occurrences(
    hashed: DataFrame, groups: int, bucket_range: range
) -> DataFrame:
    """Group each bucket's windows by hash and route every occurrence after the first to its document group."""

    def find_repeats(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() < 0:
            yield from (batch.drop_columns("hash") for batch in batches)
            return
        buffer: list[Windows] = []

        def flush_repeats() -> pa.RecordBatch:
            earliest, repeats = _split_first_and_repeats(
                {
                    name: np.concatenate([part.pop(name) for part in buffer])
                    for name in _OCCURRENCE_COLUMNS
                }
            )
            buffer[:] = [earliest]
            return _route_to_doc_groups(repeats, groups)

        for batch in batches:
            buffer.append({name: flat(batch[name]) for name in _OCCURRENCE_COLUMNS})
            if sum(len(part["hash"]) for part in buffer[1:]) > _WINDOWS_BETWEEN_SORTS:
                yield flush_repeats()
        yield flush_repeats()

    return group_by_sized_partitions(
        hashed, "address", len(bucket_range), _BUCKET_BYTES
    ).applyInArrow(find_repeats, _POSITIONS_SCHEMA)


def _merge_spans(repeats: DataFrame, window: int, groups: int) -> DataFrame:
    def merge_windows(table: pa.Table) -> pa.Table:
        positions = [flat(table[name]) for name in _POSITION_COLUMNS]
        order = np.lexsort(positions[::-1])
        doc_rank, text_tag, start = (values[order] for values in positions)
        cumulative_gaps = np.cumsum(np.diff(start, prepend=0) > window)
        first_idx = run_starts(doc_rank, text_tag, cumulative_gaps)
        last_idx = np.append(first_idx[1:], len(start)) - 1
        spans = pa.StructArray.from_arrays(
            [start[first_idx], start[last_idx] + window], ["start", "stop"]
        )
        doc_starts = run_starts(doc_rank[first_idx], text_tag[first_idx])
        return pa.table(
            {
                "doc_rank": doc_rank[first_idx[doc_starts]],
                "text_tag": text_tag[first_idx[doc_starts]],
                "spans": to_list_array(
                    np.diff(doc_starts, append=len(first_idx)), spans
                ),
            }
        )

    by_doc_group = group_by_sized_partitions(
        repeats, "address", groups, _BUCKET_BYTES // _WINDOWS_PER_REPEAT
    )
    return by_doc_group.applyInArrow(
        merge_windows, f"doc_rank bigint, text_tag bigint, spans {_SPANS_TYPE}"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with each word's trailing whitespace."""

    def drop_span_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    whitespace = r"[\x20\x09-\x0D]*+"
    return array_join(
        evaluate_once(
            regexp_extract_all(text, lit(whitespace + WORD_PATTERN + whitespace), 0),
            drop_span_words,
        ),
        "",
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, passes: int = 2
) -> DataFrame:
    """Remove from ``text`` every word inside a window of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Windows are
    compared on the original input. Adds ``removed_spans``, the maximal runs of removed words as zero-based,
    half-open (start, stop) word positions, and ``n_removed``, their total length. Every row is returned.
    Texts without repeats, including null, empty and short ones, are unchanged; a fully removed text becomes empty.

    Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document, so they are not deduplicated against each other.

    The buckets are processed in ``passes`` passes. More passes reduce peak shuffle space but
    hash the texts more often; the result is the same.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be positive")
    rows = _add_doc_keys(docs)
    texts = rows.select("doc_rank", "text_tag", "row.text")
    buckets = group_count(docs, _BUCKET_BYTES)
    bucket_ranges = [
        range(buckets * i // passes, buckets * (i + 1) // passes) for i in range(passes)
    ]
    repeats = [
        settle(
            _find_repeat_occurrences(
                _hash_windows(texts, window, buckets, bucket_range),
                buckets,
                bucket_range,
            )
        )
        for bucket_range in bucket_ranges
    ]
    doc_spans = settle(_merge_spans(union_all(repeats), window, buckets))
    unpin(*repeats)

    text = col("row.text")
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    output_columns = {
        "text": when(isnull("spans"), text).otherwise(
            _remove_spans(text, col("spans"))
        ),
        "removed_spans": spans,
        "n_removed": aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda total, span: total + span.stop - span.start,
        ),
    }
    return unpack_rows(
        skew_join(rows, doc_spans, ["doc_rank", "text_tag"], "left"), output_columns
    )

"""Align the tokens that two tokenizers, A and B, produce for the same texts, for cross-tokenizer distillation.

Two tokens are linked if their byte ranges overlap. Every token end offset from either tokenizer
ends exactly one link, so a full outer hash join on (document, end) has one row per link. Where
both sides match, the row also ends a group: the shortest runs of A and B tokens that cover the same bytes.

Each task runs this join in Arrow on batches of its texts, and pre-aggregates its id pair counts before Spark
merges them. Texts are tokenised once and never shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    shiftleft,
    shiftright,
)

from vigilist.llm.arrays import (
    to_binary_array,
    to_list_array,
    blob_bytes,
    blob_lengths,
    flat,
    list_lengths,
    parent_indices,
    text_slices,
)
from vigilist.llm.frames import (
    pack_rows,
    fingerprint,
    collect_top_rows,
    settle,
    unpack_rows,
)
from vigilist.llm.tokenizer_files import Encoder, TokenizerFile
from vigilist.operators.joins import skew_join

# Bit flags for which side's token ends at a link's end offset: A, B or both.
_ENDS_A, _ENDS_B, _ENDS_GROUP = 1, 2, 3
# Separator after an id in formatted groups: within a side, after the A side, after a group, after the last group.
_SEPARATORS = (",", "|", ";", "")

_JOIN_BATCH_BYTES = 1 << 17
_LINKS_PER_BATCH = 1 << 17
_COUNTS_BETWEEN_MERGES = 1 << 19

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNMENT_SCHEMA = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, "
    "alignment: struct<ids_a: binary, ids_b: binary, ends: binary>>"
)


def _pack_int_pair(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.bit_wise_or(
        pc.shift_left(high.cast(pa.int64()), 32), low.cast(pa.int64())
    )


def _make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _token_end_offsets(
    ids: pa.ListArray, token_lengths: pa.Array, side: int
) -> pa.Table:
    """Build a join ``key`` for each token from its document index and its end byte offset in that document."""
    doc_idx = pc.list_parent_indices(ids)
    end_offsets = pc.cumulative_sum(token_lengths.take(pc.list_flatten(ids)))
    doc_offsets = pa.concat_arrays([pa.array([0]), end_offsets]).take(
        pc.subtract(ids.offsets, ids.offsets[0])
    )
    key = _pack_int_pair(doc_idx, pc.subtract(end_offsets, doc_offsets.take(doc_idx)))
    return pa.table(
        {"key": key, f"side {side}": pa.repeat(pa.scalar(side, pa.uint8()), len(key))}
    )


def _align_batch(
    ids_a: pa.ListArray, ids_b: pa.ListArray, lengths_a: pa.Array, lengths_b: pa.Array
) -> pa.StructArray:
    ends_a = _token_end_offsets(ids_a, lengths_a, _ENDS_A)
    ends_b = _token_end_offsets(ids_b, lengths_b, _ENDS_B)
    key, flags_a, flags_b = ends_a.join(
        ends_b, "key", join_type="full outer", use_threads=False
    ).columns
    order = np.argsort(key.to_numpy(), kind="stable")
    ends = pc.add(flags_a.fill_null(0), flags_b.fill_null(0)).to_numpy()[order]
    n_a = list_lengths(ids_a).astype(np.int64)
    n_b = list_lengths(ids_b).astype(np.int64)
    n_links = np.diff(
        np.searchsorted(key.to_numpy(), np.arange(len(ids_a) + 1) << 32, sorter=order)
    )
    packed = _make_struct_array(
        ids_a=to_binary_array(n_a, flat(ids_a)),
        ids_b=to_binary_array(n_b, flat(ids_b)),
        ends=to_binary_array(n_links, ends),
    )
    return _make_struct_array(
        n_a=n_a,
        n_b=n_b,
        n_groups=n_a + n_b - n_links,
        n_links=n_links,
        alignment=packed,
    )


def align_tokens(
    docs: DataFrame, tokenizer_a: TokenizerFile, tokenizer_b: TokenizerFile
) -> DataFrame:
    """Replace ``text`` with the packed ``alignment`` of its tokens, and add ``n_a``, ``n_b``, ``n_groups``, ``n_links``.

    Both tokenizers encode the whole text with a leading space, treating special token names as plain text.
    A text has no tokens if it is null or empty, or if either tokenizer does not round-trip it byte for byte.
    Each row is aligned independently, including duplicates. Persist the result before reading it more than once.
    """
    tokenizer_files = docs.sparkSession.sparkContext.broadcast(
        [tuple(tokenizer_a), tuple(tokenizer_b)]
    )

    @arrow_udf(_ALIGNMENT_SCHEMA)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(TokenizerFile(*file) for file in tokenizer_files.value)
        for texts in (batch[rows] for batch in batches for rows in text_slices(batch)):
            (ids_a, ids_b), slices = encoder(texts), text_slices(
                texts, _JOIN_BATCH_BYTES
            )
            yield pa.concat_arrays(
                [
                    _align_batch(ids_a[rows], ids_b[rows], *encoder.token_lengths)
                    for rows in slices
                ]
            )

    packed_rows = pack_rows(docs, {"found": align.asNondeterministic()("text")})
    return unpack_rows(
        packed_rows,
        {name: col("found")[name] for name in (*_COUNT_COLUMNS, "alignment")},
    ).drop("text")


class _Links(NamedTuple):
    """The concatenated links of a batch of packed alignments. Token indices run across all its documents."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    ends: np.ndarray
    per_document: np.ndarray

    @classmethod
    def of(cls, alignments: pa.StructArray) -> "_Links":
        ids_a, ids_b, ends = map(blob_bytes, alignments.flatten())

        def unpack_ids(packed: np.ndarray, side: int) -> np.ndarray:
            return (
                packed.view(f"u{len(packed) // np.count_nonzero(ends & side)}")
                if len(packed)
                else packed
            )

        return cls(
            unpack_ids(ids_a, _ENDS_A),
            unpack_ids(ids_b, _ENDS_B),
            ends,
            blob_lengths(alignments.field("ends")),
        )

    def tokens(self, side: int) -> np.ndarray:
        """Return each link's token index on the given side."""
        is_token_end = self.ends & side > 0
        return np.cumsum(is_token_end) - is_token_end

    def id_pairs(self) -> pa.Table:
        """Return each link's ``document`` index and its two token ids packed into one ``pair``."""
        ids_a = pa.array(self.ids_a).take(self.tokens(_ENDS_A))
        ids_b = pa.array(self.ids_b).take(self.tokens(_ENDS_B))
        return pa.table(
            {
                "document": parent_indices(self.per_document),
                "pair": _pack_int_pair(ids_a, ids_b),
            }
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values by document."""
        return np.diff(
            np.append(0, np.cumsum(values))[np.cumsum(self.per_document)], prepend=0
        )


def _link_slices(batches: Iterable[pa.StructArray]) -> Iterator[_Links]:
    return (
        _Links.of(batch[rows])
        for batch in batches
        for rows in text_slices(batch.field("ends"), _LINKS_PER_BATCH)
    )


def unpack_alignments(aligned: DataFrame) -> DataFrame:
    """Add the arrays ``ids_a`` and ``ids_b``, and ``links``: each link's zero-based positions (a, b) in those arrays."""

    @arrow_udf(
        "struct<ids_a: array<int>, ids_b: array<int>, links: array<struct<a: int, b: int>>>"
    )
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def unpack_side(
            links: _Links, ids: np.ndarray, side: int
        ) -> tuple[pa.Array, np.ndarray]:
            token_counts = links.totals(links.ends & side > 0)
            positions = links.tokens(side) - np.repeat(
                np.cumsum(token_counts) - token_counts, links.per_document
            )
            return to_list_array(token_counts, ids.astype(np.int32)), positions.astype(
                np.int32
            )

        for links in _link_slices(batches):
            (ids_a, pos_a), (ids_b, pos_b) = unpack_side(
                links, links.ids_a, _ENDS_A
            ), unpack_side(links, links.ids_b, _ENDS_B)
            yield _make_struct_array(
                ids_a=ids_a,
                ids_b=ids_b,
                links=to_list_array(
                    links.per_document, _make_struct_array(a=pos_a, b=pos_b)
                ),
            )

    packed_rows = pack_rows(
        aligned, {"found": unpack.asNondeterministic()("alignment")}
    )
    return unpack_rows(
        packed_rows, {name: col("found")[name] for name in ("ids_a", "ids_b", "links")}
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked pair (``id_a``, ``id_b``) and materialise the result.

    Every row counts as a document, including duplicates. ``is_best`` marks the pair with the highest
    document count for its A id, including all ties.
    """

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by("pair", use_threads=False)
            .aggregate([("count_all", "sum")])
        )
        return sums.rename_columns({"count_all_sum": "count_all"})

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for links in _link_slices(batch["alignment"] for batch in batches):
            distinct = (
                links.id_pairs()
                .group_by(["document", "pair"], use_threads=False)
                .aggregate([])
            )
            buffer.append(
                distinct.group_by("pair", use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
            if sum(map(len, buffer)) > _COUNTS_BETWEEN_MERGES:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        yield from merge_counts(buffer).to_batches() if buffer else ()

    pair = col("pair")
    doc_count = col("documents")
    return settle(
        aligned.select("alignment")
        .mapInArrow(count_pairs, "pair bigint, count_all bigint")
        .groupBy(
            shiftright(pair, 32).cast("int").alias("id_a"),
            pair.bitwiseAND(2**32 - 1).cast("int").alias("id_b"),
        )
        .agg(F.sum("count_all").alias("documents"))
        # Window partitions are bounded: each A id has at most one row per B id.
        .withColumn(
            "is_best", doc_count == F.max(doc_count).over(Window.partitionBy("id_a"))
        )
    )


class _GroupFormatter:
    """Formats each document's groups as a string, using a cached lookup table of (id, separator) strings."""

    def __init__(self) -> None:
        self._spelt = pa.array([], pa.string())

    def __call__(self, links: _Links) -> pa.Array:
        separator_count = len(_SEPARATORS)
        id_count = 1 + int(max(links.ids_a.max(initial=0), links.ids_b.max(initial=0)))
        if len(self._spelt) < separator_count * id_count:
            self._spelt = pa.array(
                [
                    f"{token_id}{sep}"
                    for token_id in range(1 << id_count.bit_length())
                    for sep in _SEPARATORS
                ]
            )
        group_end_a, group_end_b = (
            links.ends[links.ends & side > 0] == _ENDS_GROUP
            for side in (_ENDS_A, _ENDS_B)
        )
        run_lengths = np.column_stack(
            [
                np.diff(np.flatnonzero(group_end), prepend=-1)
                for group_end in (group_end_a, group_end_b)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())
        lookup_idx = np.empty(len(is_a), np.int32)
        lookup_idx[is_a] = links.ids_a.astype(np.int32) * separator_count + group_end_a
        lookup_idx[~is_a] = links.ids_b.astype(
            np.int32
        ) * separator_count + group_end_b * np.int32(2)
        token_counts = links.per_document + links.totals(links.ends == _ENDS_GROUP)
        lookup_idx[np.cumsum(token_counts)[token_counts > 0] - 1] += 1
        return pc.binary_join(
            to_list_array(token_counts, self._spelt.take(lookup_idx)), ""
        )


def _find_pair_indices(pairs: pa.ChunkedArray, sorted_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``sorted_pairs``. Missing pairs map to its last entry, which is a sentinel."""
    encoded = pairs.combine_chunks().dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = np.searchsorted(sorted_pairs, distinct)
    return np.where(sorted_pairs[indices] == distinct, indices, len(sorted_pairs) - 1)[
        encoded.indices.to_numpy()
    ]


def _scores_by_join(
    rows: DataFrame, counts: DataFrame, broadcast_counts: Broadcast
) -> DataFrame:
    """Sum the scores of links whose pairs were not broadcast, per alignment ``content`` fingerprint."""

    def count_rare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_pairs = broadcast_counts.value["pair"]
        for batch in batches:
            for row_slice in text_slices(
                batch["alignment"].field("ends"), _LINKS_PER_BATCH
            ):
                links = _Links.of(batch["alignment"][row_slice]).id_pairs()
                rare_links = links.filter(
                    _find_pair_indices(links["pair"], common_pairs)
                    == len(common_pairs) - 1
                )
                pair_counts = rare_links.group_by(
                    ["document", "pair"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from pair_counts.set_column(
                    0,
                    "content",
                    batch["content"][row_slice].take(pair_counts["document"]),
                ).to_batches()

    alignments = rows.select("content", "row.alignment")
    link_count = col("count_all")
    rare_pairs = alignments.mapInArrow(
        count_rare_pairs, "content binary, pair bigint, count_all bigint"
    )
    return settle(
        skew_join(rare_pairs.distinct(), counts, ["pair"])
        .groupBy("content")
        .agg(
            *[
                F.sum(link_count * col(name)).alias(name)
                for name in ("n_best", "count_sum")
            ]
        )
    )


def score_alignments(
    aligned: DataFrame, id_pairs: DataFrame, broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Score each row's links by the pair frequencies from ``count_id_pairs``, and add its formatted ``groups``.

    ``n_best`` is the number of links whose pair is marked ``is_best``, and ``count_sum`` is the sum of the pair
    document counts over all links; uncounted pairs contribute 0. ``groups`` has the format ``a1,a2|b1;a3|b2,b3``,
    with decimal ids. A row without tokens gets zeros and an empty string.

    The ``broadcast_pairs`` most frequent pairs are broadcast. Links with any other pair are scored by a join.
    """
    counts = id_pairs.select(
        (shiftleft(col("id_a").cast("bigint"), 32) + col("id_b")).alias("pair"),
        col("is_best").cast("bigint").alias("n_best"),
        col("documents").alias("count_sum"),
    )
    top_pairs, is_complete = collect_top_rows(counts, "count_sum", broadcast_pairs)
    lookup_table = top_pairs.sort_by("pair")
    sentinel = {"pair": np.iinfo(np.int64).max, "n_best": 0, "count_sum": 0}
    lookup_columns = {
        name: np.append(lookup_table[name], value) for name, value in sentinel.items()
    }
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(lookup_columns)

    @arrow_udf("struct<n_best: bigint, count_sum: bigint, groups: string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        format_groups = _GroupFormatter()
        for links in _link_slices(batches):
            indices = _find_pair_indices(
                links.id_pairs()["pair"], broadcast_counts.value["pair"]
            )
            totals = {
                name: links.totals(broadcast_counts.value[name][indices])
                for name in ("n_best", "count_sum")
            }
            yield _make_struct_array(**totals, groups=format_groups(links))

    rows = pack_rows(
        aligned, {"content": fingerprint(concat("alignment.ids_a", "alignment.ids_b"))}
    )
    output_columns = {
        name: col("found")[name] for name in ("n_best", "count_sum", "groups")
    }
    if not is_complete:
        rows = skew_join(
            rows, _scores_by_join(rows, counts, broadcast_counts), ["content"], "left"
        )
        output_columns |= {
            name: output_columns[name] + coalesce(name, lit(0))
            for name in ("n_best", "count_sum")
        }
    return unpack_rows(
        rows.withColumn("found", score.asNondeterministic()("row.alignment")),
        output_columns,
    )

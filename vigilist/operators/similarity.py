"""Exact text similarity joins. Only texts that share a signature are compared, with no false negatives.

Signature rows carry a 64-bit hash of their text instead of the text itself. Every candidate pair is
then verified against the full texts.
"""

import json
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from vigilist.functions.text import ColumnOrName
from vigilist.operators.joins import fan_out_join, skew_join, repartition_for_fanout
from vigilist.session import get_shuffle_partitions
from vigilist.sources.scratch import pin

# Segments per allowed edit. Texts in the same bucket differ in at most one out of this many segments.
_SEGMENTS_PER_EDIT = 4

# Buckets with more right-side texts than this are subdivided instead of being compared directly.
_BUCKET_SIZE = 256

# Sets with more trigrams than this use trigram pairs as signatures; triples would produce too many.
_LARGE_SET_SIZE = 64

# Caps the broadcast trigram frequency table. Other trigrams count as equally rare; any order finds all pairs.
_COMMON_TRIGRAMS = 100_000
_TRIGRAM_BITS = 31

# Approximate number of signatures a task can sort in 100 MB of memory.
_SIGNATURES_PER_TASK = 1_000_000

# Signatures with more indexed texts than this use a distributed join instead of being collected into one array.
_TRIGRAM_BUCKET_SIZE = 2_000


def _join_signatures(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sort-merge join on the signature. Spark's size estimates ignore signature fan-out, so a broadcast is unsafe."""
    return left.join(right.hint("merge"), "_signature")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor)).cast("int")


def _explode_segment_masks(max_edits: int, max_growth: int) -> Column:
    """Generate one row per combination of masked segments and their possible length changes.

    The columns are ``segment0``, ``growth0``, ``segment1`` and so on. Using arrays would make the
    generated code too large for the JVM to compile.
    """
    length_deltas = range(-max_growth, max_growth + 1)
    masks = {}
    for masked in combinations(range(max_edits * _SEGMENTS_PER_EDIT), max_edits):
        for growth in product(length_deltas, repeat=max_edits):
            edit_cost = sum(map(abs, growth))
            # If length changes use up all edits, masks that differ only in an unchanged segment are equivalent.
            dedup_key = tuple(
                change
                for change in zip(masked, growth)
                if change[1] or edit_cost < max_edits
            )
            if edit_cost <= max_edits:
                masks.setdefault(dedup_key, masked + growth)
    columns = [
        f"{prefix}{edit}"
        for prefix in ("segment", "growth")
        for edit in range(max_edits)
    ]
    masks_json = json.dumps([dict(zip(columns, values)) for values in masks.values()])
    return inline(
        from_json(
            lit(masks_json),
            f"array<struct<{', '.join(f'{column}: int' for column in columns)}>>",
        )
    )


def _subdivide_buckets(
    bucketed: DataFrame, max_edits: int, max_growth: int
) -> DataFrame:
    """Assign each row to one sub-bucket per segment mask of ``_rest``, the remainder not yet known to match.

    The new signature hashes the old one with the unmasked text; the masked text becomes the new remainder.
    A remainder assumed to have changed length is split at the segment boundaries of its original length.
    """
    length = col("length")
    n_segments = col("segments")
    masked = [col(f"segment{edit}") for edit in range(max_edits)]
    unmasked_parts = []
    masked_parts = []
    position = lit(1)
    shift = lit(0)
    for edit, segment in enumerate(masked):
        start = _div(length * segment, n_segments) + shift + 1
        shift = shift + col(f"growth{edit}")
        end = _div(length * (segment + 1), n_segments) + shift + 1
        unmasked_parts.append(substr("_rest", position, start - position))
        masked_parts.append(substr("_rest", start, end - start))
        position = end
    signature = xxhash64(
        "_signature", length, *masked, *unmasked_parts, substr("_rest", position)
    )

    id_column = bucketed.columns[0]
    return (
        repartition_for_fanout(bucketed, id_column)
        .distinct()
        .withColumn("length", F.length("_rest"))
        .select("*", _explode_segment_masks(max_edits, max_growth))
        .withColumn("length", length - shift)
        .withColumn(
            "segments",
            greatest(
                lit(max_edits), least(length, lit(max_edits * _SEGMENTS_PER_EDIT))
            ),
        )
        .filter((length >= 0) & (masked[-1] < n_segments))
        .select(
            id_column,
            signature.alias("_signature"),
            concat(*masked_parts).alias("_rest"),
        )
    )


def _match_within_buckets(
    left: DataFrame, right: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return same-bucket (_left, _right) ids with remainders within ``max_edits``, subdividing oversized buckets."""

    def match_against(targets: DataFrame) -> DataFrame:
        candidates = _join_signatures(
            left, targets.withColumnRenamed("_rest", "_target_rest")
        )
        return candidates.filter(
            levenshtein("_rest", "_target_rest", max_edits) >= 0
        ).select("_left", "_right")

    sizes = right.groupBy("_signature").agg(
        count("*").alias("texts"), F.max(F.length("_rest")).alias("longest")
    )
    oversized = pin(
        sizes.filter((col("texts") > bucket_size) & (col("longest") > max_edits))
    )
    if oversized.isEmpty():
        return match_against(right)

    def subdivide(bucketed: DataFrame, max_growth: int) -> DataFrame:
        rows_to_split = skew_join(
            bucketed, oversized, ["_signature"], "left_semi"
        ).select(*bucketed.columns)
        return _subdivide_buckets(pin(rows_to_split), max_edits, max_growth)

    sub_bucket_matches = _match_within_buckets(
        subdivide(left, max_edits), subdivide(right, 0), max_edits, bucket_size
    )
    return match_against(
        skew_join(right, oversized, ["_signature"], "left_anti")
    ).union(sub_bucket_matches)


def edit_distance_pairs(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_edits: int,
    within: Sequence[str] = (),
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct text pairs within ``max_edits`` (1 or 2) edits, with their Levenshtein ``distance``.

    Each text is split into segments. Since k edits affect at most k segments, two similar texts are
    identical outside some k segments and share the bucket for that mask. Buckets with many texts, such
    as numbered subsidiaries, are subdivided recursively on the segments that differ.

    ``within`` lists additional columns that must be equal. The left side is replicated into several times
    more buckets than the right, so pass the smaller input as ``left``. Both inputs are read more than once.
    """
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")

    def prepare_side(
        rows: DataFrame, text_column: str, id_column: str, max_growth: int
    ) -> tuple[DataFrame, DataFrame]:
        texts = (
            rows.select(*within, text_column)
            .dropna()
            .withColumn(id_column, xxhash64(*within, text_column))
        )
        bucketed = texts.select(
            id_column,
            xxhash64(lit(0), *within).alias("_signature"),
            col(text_column).alias("_rest"),
        )
        return texts.distinct(), (
            bucketed.distinct()
            if within
            else _subdivide_buckets(bucketed, max_edits, max_growth)
        )

    left, probes = prepare_side(left, left_column, "_left", max_edits)
    right, targets = prepare_side(right, right_column, "_right", 0)
    candidate_ids = _match_within_buckets(
        probes, targets, max_edits, bucket_size
    ).distinct()
    candidates = skew_join(
        skew_join(candidate_ids, left, ["_left"]), right, ["_right", *within]
    )
    distance = levenshtein(left_column, right_column, max_edits).alias("distance")
    return candidates.select(*within, left_column, right_column, distance).filter(
        col("distance") >= 0
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))."), 1))


def _max_missing_trigrams(size: Column, max_missing_ratio: Fraction) -> Column:
    """Return how many of a text's trigrams may be missing from a match, given the allowed ratio."""
    return _div(size * max_missing_ratio.numerator, max_missing_ratio.denominator)


def _estimate_signature_tasks(texts: DataFrame, threshold: Fraction) -> tuple[int, int]:
    """Return the text count and the estimated number of tasks needed to sort the signatures in memory."""
    size = greatest(F.length("text").cast("long") - 2, lit(0))
    max_missing = _max_missing_trigrams(size, 1 - threshold).cast("double")
    n_pairs = (max_missing + 1) * (max_missing + 2) / 2
    n_signatures = when(size > _LARGE_SET_SIZE, n_pairs).otherwise(
        n_pairs * (max_missing + 3) / 3
    )
    n_texts, n_tasks = texts.agg(
        count("*"), ceil(F.sum(n_signatures) / _SIGNATURES_PER_TASK)
    ).first()
    return n_texts, max(n_tasks or 0, get_shuffle_partitions(texts.sparkSession))


def _rank_trigrams(texts: DataFrame, n_tasks: int) -> DataFrame:
    """Return each text's trigrams by ascending frequency, their count, and a 64-bit bitmap of their hashes.

    Each ranked trigram is packed into one integer: its hash in the low bits and its frequency in the high bits.
    """
    gram_hash = shiftrightunsigned(xxhash64("gram"), 64 - _TRIGRAM_BITS)
    grams = texts.repartition(n_tasks, "id").select(
        "id", explode(trigrams("text")).alias("gram")
    )
    grams = grams.withColumn("gram", gram_hash)
    frequencies = (
        grams.groupBy("gram")
        .count()
        .orderBy(desc("count"), "gram")
        .limit(_COMMON_TRIGRAMS)
    )
    ranked_gram = shiftleft(coalesce("count", lit(0)), _TRIGRAM_BITS).bitwiseOR(
        col("gram")
    )
    # Pad every text with the same two values so that even a single trigram can form a triple.
    return (
        grams.join(broadcast(frequencies), "gram", "left")
        .groupBy("id")
        .agg(
            concat(sort_array(collect_list(ranked_gram)), lit([0, 0])).alias(
                "rarest_first"
            ),
            count("*").alias("size"),
            bit_or(expr("shiftleft(1L, int(pmod(gram, 64)))")).alias("bitmap"),
        )
    )


def _trigram_signatures(
    texts: DataFrame, threshold: Fraction, max_diff_ratio: Fraction
) -> DataFrame:
    """Hash every trigram combination that could be the rarest three (or two) shared with a matching text.

    A combination is ``indexed`` if the match can be at least as large as the text. Signatures are never
    shuffled: each text is shuffled once per possible ``lead`` (first trigram), and its signatures are generated
    afterwards. A lead found in more than one task's share of the texts is salted by the second trigram.
    """
    n_texts, n_tasks = _estimate_signature_tasks(texts, threshold)
    texts_per_salt = n_texts // get_shuffle_partitions(texts.sparkSession) + 1
    size, width, first, second = map(col, ("size", "width", "first", "second"))

    def get_signature_width(is_large: Column) -> Column:
        return when(is_large, 2).otherwise(3)

    def extract_hash(ranked_gram: Column) -> Column:
        return ranked_gram.bitwiseAND(2**_TRIGRAM_BITS - 1).cast("int")

    own_width = get_signature_width(size > _LARGE_SET_SIZE)
    match_width = get_signature_width(
        size * threshold.denominator > _LARGE_SET_SIZE * threshold.numerator
    )
    max_missing = when(
        width == own_width, _max_missing_trigrams(size, 1 - threshold)
    ).otherwise(_max_missing_trigrams(size, max_diff_ratio))
    prefixes = (
        _rank_trigrams(texts, n_tasks)
        .withColumn("width", explode(array_distinct(array(own_width, match_width))))
        .select(
            "*",
            posexplode(F.slice("rarest_first", 1, max_missing + 1)).alias(
                "first", "lead"
            ),
        )
        .select(
            *("id", "size", "bitmap", "width", "first"),
            extract_hash(col("lead")).alias("lead"),
            (_div(shiftrightunsigned("lead", _TRIGRAM_BITS), texts_per_salt) + 1).alias(
                "lanes"
            ),
            transform(
                F.slice("rarest_first", first + 2, max_missing + width - first - 1),
                extract_hash,
            ).alias("rest"),
        )
        .withColumn(
            "lane",
            explode(
                array_distinct(transform("rest", lambda gram: gram % col("lanes")))
            ),
        )
        .repartition(n_tasks, "lead", "lane")
    )
    last_index = F.size("rest") - 1
    third_indices = when(width == 2, array(second)).otherwise(
        sequence(second + 1, last_index)
    )
    return (
        prefixes.withColumn(
            "second", explode(sequence(lit(0), last_index - (width - 2)))
        )
        .filter(get("rest", second) % col("lanes") == col("lane"))
        .withColumn("third", explode(third_indices))
        .select(
            *("id", "size", "bitmap", "lead", "lane"),
            xxhash64(
                "width", "lead", get("rest", second), get("rest", col("third"))
            ).alias("_signature"),
            (
                first + 1 + col("third")
                < _max_missing_trigrams(size, max_diff_ratio) + width
            ).alias("indexed"),
        )
    )


def _find_signature_matches(
    signatures: DataFrame, max_diff_ratio: Fraction, bucket_size: int
) -> DataFrame:
    """Return the id pairs that pass the bitmap filter and share a signature indexed for the smaller text."""
    a, b, is_indexed, is_oversized = map(col, ("a", "b", "indexed", "crowded"))
    is_smaller = (a["size"] < b["size"]) | (
        (a["size"] == b["size"]) & (a["id"] < b["id"])
    )
    hamming_distance = bit_count(a["bitmap"].bitwiseXOR(b["bitmap"]))
    is_candidate = (
        hamming_distance * max_diff_ratio.denominator
        <= (a["size"] + b["size"]) * max_diff_ratio.numerator
    ) & is_smaller
    id_columns = a["id"].alias("id_a"), b["id"].alias("id_b")

    # The signature determines ``lead`` and ``lane``; including them lets Spark reuse the existing partitioning.
    bucket_window = Window.partitionBy("_signature", "lead", "lane")
    text_struct = struct("id", "size", "bitmap")
    compared = pin(
        signatures.withColumn(
            "crowded", count_if(is_indexed).over(bucket_window) > bucket_size
        )
        .withColumn(
            "mates",
            collect_list(when(is_indexed & ~is_oversized, text_struct)).over(
                bucket_window
            ),
        )
        .select(
            "_signature",
            is_indexed,
            is_oversized,
            text_struct.alias("b"),
            explode_outer("mates").alias("a"),
        )
        .filter(is_oversized | is_candidate)
        .select(
            *id_columns,
            when(is_oversized, struct("_signature", is_indexed, b)).alias("waiting"),
        )
        .distinct()
    )
    deferred = compared.filter(isnotnull("waiting")).select("waiting.*")
    targets = deferred.filter(is_indexed).select("_signature", b.alias("a"))
    probes = deferred.drop("indexed")
    deferred_matches = (
        fan_out_join(probes, targets, ["_signature"])
        .filter(is_candidate)
        .select(*id_columns)
    )
    return (
        compared.filter(isnull("waiting"))
        .select("id_a", "id_b")
        .union(deferred_matches)
        .distinct()
    )


def trigram_similar_pairs(
    rows: DataFrame,
    text_column: str,
    threshold: Fraction,
    bucket_size: int = _TRIGRAM_BUCKET_SIZE,
) -> DataFrame:
    """Find all unique pairs of distinct texts whose trigram Jaccard similarity is at least ``threshold``.

    Returns ``text_a``, ``text_b`` and ``similarity``. Uses prefix filtering: with trigrams sorted by ascending
    frequency, two similar texts must share three of their first few (Wang, Li and Feng, SIGMOD 2012). Most
    candidates are then pruned early by the Hamming distance between their bitmaps.
    """
    texts = pin(rows.select(col(text_column).alias("text")).dropna().distinct())
    texts = texts.select(xxhash64("text").alias("id"), "text")
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    candidates = _find_signature_matches(
        _trigram_signatures(texts, threshold, max_diff_ratio),
        max_diff_ratio,
        bucket_size,
    )
    for side in "ab":
        candidates = skew_join(
            candidates, texts.toDF(f"id_{side}", f"text_{side}"), [f"id_{side}"]
        )

    intersection_size = F.size(array_intersect(trigrams("text_a"), trigrams("text_b")))
    union_size = F.size(array_union(trigrams("text_a"), trigrams("text_b")))
    matches = candidates.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "text_a", "text_b", (intersection_size / union_size).alias("similarity")
    )

"""Test the similarity joins against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit, sha2, substring

from tests.support import assert_same_rows, get_executed_plan, frame
from vigilist.operators.similarity import edit_distance_pairs, trigram_similar_pairs
from vigilist.sources.scratch import pin

ALPHABET = "abc é語𠀁\n"


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def generate_text_variants(
    rng: random.Random, lengths: list[int], variants: int, max_edits: int
) -> list[str]:
    """Generate a random string of each length and return variants with up to ``max_edits`` random edits."""
    texts = []
    for length in lengths:
        base = "".join(rng.choices(ALPHABET, k=length))
        for _ in range(variants):
            text = base
            for _ in range(rng.randint(0, max_edits)):
                pos = rng.randint(0, len(text))
                text = (
                    text[:pos]
                    + rng.choice(["", rng.choice(ALPHABET)])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.append(text)
    return texts


def brute_force_similar_pairs(left, right, max_edits):
    distances = {
        (a, b): levenshtein(a, b)
        for a in set(left)
        for b in set(right)
        if abs(len(a) - len(b)) <= max_edits
    }
    return [
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= max_edits
    ]


@pytest.mark.parametrize("bucket_size", [1, 64])
@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits, bucket_size):
    texts = generate_text_variants(
        random.Random(max_edits),
        [*range(28), 95, 96, 97, 130],
        variants=12,
        max_edits=2,
    )
    left, right = texts[::2], texts[1::2]
    pairs_df = edit_distance_pairs(
        frame(spark, "a string", [(text,) for text in [*left, None]]),
        "a",
        frame(spark, "b string", [(text,) for text in [*right, None]]),
        "b",
        max_edits,
        bucket_size=bucket_size,
    )
    expected = brute_force_similar_pairs(left, right, max_edits)
    assert len(expected) > 150
    assert_same_rows(pairs_df, expected)


def test_edit_distance_join_finds_all_pairs_in_small_and_large_groups(spark):
    rng = random.Random(3)
    groups = {
        1: generate_text_variants(rng, [9], 8, 2),
        2: generate_text_variants(rng, list(range(4, 24)), 10, 2),
    }
    groups[3] = groups[2][::-1]
    left = frame(
        spark,
        "g int, a string",
        [(g, text) for g in groups for text in groups[g][::2]] + [(None, "x")],
    )
    right = frame(
        spark,
        "g int, b string",
        [(g, text) for g in groups for text in groups[g][1::2]] + [(None, "x")],
    )
    expected = [
        (g, *pair)
        for g, texts in groups.items()
        for pair in brute_force_similar_pairs(texts[::2], texts[1::2], 2)
    ]
    assert_same_rows(
        edit_distance_pairs(left, "a", right, "b", 2, within=["g"], bucket_size=32),
        expected,
    )


def test_edit_distance_join_avoids_all_pairs_comparison_for_shared_prefix(spark):
    def make_numbered_names(column: str, suffix: str):
        id_hash = substring(sha2(col("id").cast("string"), 256), 1, 12)
        name = concat(lit("long shared words " * 5), id_hash, lit(suffix))
        return spark.range(50_000).select(name.alias(column))

    assert (
        edit_distance_pairs(
            make_numbered_names("a", ""), "a", make_numbered_names("b", "!"), "b", 1
        ).count()
        == 50_000
    )


def test_edit_distance_join_rejects_max_edits_above_two(spark):
    with pytest.raises(ValueError, match="max_edits"):
        edit_distance_pairs(
            frame(spark, "a string", []), "a", frame(spark, "b string", []), "b", 3
        )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_trigram_join_matches_brute_force(spark, threshold):
    texts = generate_text_variants(
        random.Random(4), [*range(3, 90, 3), 200], variants=8, max_edits=3
    )
    texts += ["aaa", "aaaa", "abab", "baba", "ab", ""]
    grams = {
        text: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    pairs = combinations(grams, 2)
    similarity = {
        (a, b): Fraction(len(grams[a] & grams[b]), len(grams[a] | grams[b]))
        for a, b in pairs
    }
    expected = [
        (*sorted(pair), float(score))
        for pair, score in similarity.items()
        if score >= threshold
    ]

    pairs_df = trigram_similar_pairs(
        frame(spark, "t string", [(text,) for text in [*texts, None]]), "t", threshold
    )
    assert len(expected) > 150
    assert_same_rows(
        [(*sorted([a, b]), score) for a, b, score in pairs_df.collect()], expected
    )


@pytest.mark.parametrize("bucket_size", [0, 3])
def test_trigram_join_finds_all_pairs_with_skew_salting_and_uncounted_trigrams(
    spark, configured, monkeypatch, bucket_size
):
    configured({"spark.sql.shuffle.partitions": "23"})
    monkeypatch.setattr("vigilist.operators.similarity._COMMON_TRIGRAMS", 100)
    rng = random.Random(5)
    texts = generate_text_variants(rng, list(range(3, 100, 4)), variants=6, max_edits=3)
    texts += [f"long shared words of a company {number}" for number in range(60)]
    texts += ["".join(rng.choices("ab", k=rng.randint(3, 14))) for _ in range(100)]
    grams = {
        text: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    overlaps = [
        (a, b, len(grams[a] & grams[b]), len(grams[a] | grams[b]))
        for a, b in combinations(sorted(grams), 2)
    ]
    expected = [
        (a, b, intersection / union)
        for a, b, intersection, union in overlaps
        if 5 * intersection >= 4 * union
    ]

    df = frame(spark, "t string", [(text,) for text in texts])
    pairs_df = trigram_similar_pairs(df, "t", Fraction(4, 5), bucket_size)
    assert len(expected) > 1500
    assert_same_rows(
        [(*sorted([a, b]), score) for a, b, score in pairs_df.collect()], expected
    )


def test_trigram_join_does_not_shuffle_signatures_or_trigrams_for_typical_names(
    spark, configured, monkeypatch
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []

    def record_plan_and_pin(df):
        plans.append(get_executed_plan(df))
        return pin(df)

    monkeypatch.setattr("vigilist.operators.similarity.pin", record_plan_and_pin)
    texts = generate_text_variants(
        random.Random(6), list(range(20, 40)), variants=4, max_edits=1
    )
    pairs_df = trigram_similar_pairs(
        frame(spark, "t string", [(text,) for text in texts]), "t", Fraction(4, 5)
    )
    plan_text = "\n".join([*plans, get_executed_plan(pairs_df)])
    assert not pairs_df.isEmpty()
    assert not re.search(
        r"Exchange hashpartitioning\(_signature|SortMergeJoin [^\n]*gram#", plan_text
    )

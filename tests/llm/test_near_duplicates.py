"""Test weighted MinHash clustering against a brute-force pairwise comparison in Python."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_matches_sql,
    collect_and_check_columns,
    documents,
    edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, frame, sample_dir
from vigilist.llm import expected_sql, queries, shingle_weights
from vigilist.llm.frames import fingerprint
from vigilist.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from vigilist.llm.weighted_jaccard import find_candidate_pairs, filter_similar_pairs
from vigilist.llm.weighted_minhash import weighted_samples


def shingles(text: str) -> list[tuple]:
    tokens = words(text.lower())
    return list(zip(*(tokens[offset:] for offset in range(min(5, len(tokens))))))


def brute_force_classes(texts: set[str]) -> dict[str, frozenset]:
    counts = {text: Counter(shingles(text)) for text in texts}
    doc_freq = Counter(shingle for count in counts.values() for shingle in count)
    class_freq = Counter()
    for text in texts:
        freqs = [doc_freq[shingle] for shingle in shingles(text)]
        class_size = min(
            max(freqs[start : start + 20], default=1)
            for start in range(max(len(freqs) - 19, 1))
        )
        class_freq.update(dict.fromkeys(counts[text], 1 / class_size))
    idf = {
        shingle: 1 + math.log(len(texts) / max(freq, 1))
        for shingle, freq in class_freq.items()
    }

    def total_weight(count: Counter) -> float:
        return sum(idf[shingle] * (1 + math.log(tf)) for shingle, tf in count.items())

    totals = {text: total_weight(counts[text]) for text in texts}
    classes = {text: frozenset([text]) for text in texts}
    for a, b in combinations(sorted(texts, key=len), 2):
        overlap = total_weight(counts[a] & counts[b])
        if overlap and overlap >= (0.8 - 1e-9) * (totals[a] + totals[b] - overlap):
            classes |= dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
    return classes


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = prose(rng, 1)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    """Build near duplicates above and below the threshold, a chain of edits, a shared passage and exact duplicates."""
    rng = random.Random(1)
    original = prose(rng, 150)
    passage = prose(rng, 80)
    chain = [prose(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([2, 3, 3, 6])))
    texts = (
        [original] * 30
        + [apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(30)]
        + chain
    )
    texts += [f"{passage} {prose(rng, rng.randint(1, 40))}" for _ in range(20)] + [
        prose(rng, 50) for _ in range(60)
    ]
    texts += [
        "Three short words",
        "three  short words\n",
        "three short",
        "spam " * 50,
        "spam " * 55,
        "spam " * 9,
    ]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, original),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "rule",
    [MinHashConfig(), MinHashConfig(bands=8, samples_per_band=1)],
    ids=["usual", "crowded"],
)
def test_classes_match_brute_force(spark, rows, rule, monkeypatch):
    monkeypatch.setattr(shingle_weights, "_CHUNK_BYTES", 20_000)
    classes = brute_force_classes({text for _, text in rows if text is not None})
    expected = []
    for doc_id, text in rows:
        ids = (
            [doc_id]
            if text is None
            else [
                other_id for other_id, other_text in rows if other_text in classes[text]
            ]
        )
        expected.append(
            (doc_id, min((i for i in ids if i is not None), default=None), len(ids))
        )
    result = collect_and_check_columns(
        near_duplicate_classes(documents(spark, rows), rule)
    )
    assert_same_rows(
        [(row.doc_id, row.class_id, row.class_size) for row in result], expected
    )


def test_heavily_duplicated_text_forms_one_class(spark):
    rng = random.Random(3)
    original = prose(rng, 200)
    texts = [
        original,
        *(apply_random_edits(rng, original, 3) for _ in range(60)),
        *(prose(rng, 8) for _ in range(1200)),
    ]
    classes_df = near_duplicate_classes(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        classes_df.filter("class_size > 1").select("doc_id", "class_id"),
        [(i, 0) for i in range(61)],
    )


def test_detects_duplicate_pages_without_merging_on_shared_boilerplate(spark):
    rng = random.Random(5)
    boilerplate = prose(rng, 450)
    original = prose(rng, 490)
    pages = [f"{boilerplate} {prose(rng, 40)}" for _ in range(200)]
    copies = [apply_random_edits(rng, original, 4) for _ in range(500)]
    texts = [
        *pages,
        *(apply_random_edits(rng, page, 1) for page in pages[:100]),
        *copies,
        *(prose(rng, 6) for _ in range(19_200)),
    ]
    duplicates_df = near_duplicate_classes(
        documents(spark, list(enumerate(texts)))
    ).filter("doc_id != class_id")
    expected = [(200 + page_id, page_id) for page_id in range(100)] + [
        (copy_id, 300) for copy_id in range(301, 800)
    ]
    assert_same_rows(duplicates_df.select("doc_id", "class_id"), expected)


def test_similarity_bound_keeps_all_similar_pairs_and_prunes_dissimilar_components(
    spark, rows
):
    rng = random.Random(4)
    template, *suffixes = (prose(rng, length) for length in (170, 35, 35))
    clusters = [
        [apply_random_edits(rng, f"{template} {suffix}", 1) for _ in range(40)]
        for suffix in suffixes
    ]
    docs = documents(
        spark, [*rows, *((-i, text) for i in (1, 2) for text in clusters[i - 1])]
    )
    vectors = shingle_weights.build_shingle_vectors(docs, 5, 20, min_shared=0.8)
    vectors_with_ids = vectors.join(
        docs.select(fingerprint("text").alias("fingerprint"), "doc_id"), "fingerprint"
    )
    component_vectors = vectors_with_ids.filter("doc_id IN (-1, -2)").withColumnRenamed(
        "doc_id", "component"
    )
    assert (
        component_vectors.count() == 80
        and find_candidate_pairs(component_vectors, 0.8).isEmpty()
    )

    nodes = [row.node for row in vectors.select("node").collect()]
    matches = filter_similar_pairs(
        frame(spark, "a bigint, b bigint", list(combinations(nodes, 2))), vectors, 0.8
    ).collect()
    candidates = (
        find_candidate_pairs(vectors.withColumn("component", col("node")), 0.8)
        .select("a", "b")
        .collect()
    )
    assert set() < set(map(frozenset, matches)) <= set(
        map(frozenset, candidates)
    ) and len(candidates) < 1.5 * len(matches)


def test_deduplication_keeps_one_row_per_class(spark):
    text = prose(random.Random(2), 200)
    expected = [
        (1, f"{text} more", "en", "a"),
        (5, "", None, None),
        (7, None, None, None),
        (7, None, None, None),
    ]
    expected += [
        (None, "only nulls", None, "a"),
        (1, "same id, other text", None, None),
    ]
    duplicates = [(1, f"{text} more", "en", "b"), expected[0], (2, text), (None, text)]
    duplicates += [(6, ""), (None, "only nulls", None, "b")]
    assert_same_rows(
        [
            row[:4]
            for row in collect_and_check_columns(
                drop_near_duplicates(documents(spark, duplicates + expected))
            )
        ],
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_and_check_columns(near_duplicate_classes(documents(spark, [])))


@pytest.mark.parametrize("size", [3, 1500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    features, (weights_a, weights_b) = rng.integers(2**63, size=size), rng.uniform(
        0.1, 40, (2, size)
    )
    reordered_samples = weighted_samples(features[::-1].copy(), weights_b[::-1], 2000)
    collision_rate = np.mean(
        weighted_samples(features, weights_a, 2000) == reordered_samples
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.document_classes(spark, data_dir),
        expected_sql.DOCUMENT_CLASSES,
        data_dir,
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=0)

"""Test the quality classifier on held-out labels. The low-quality texts defined here are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import collect_and_check_columns, documents, edge_case_rows, prose
from tests.support import frame, sample_dir
from vigilist.llm import quality_classifier, queries
from vigilist.llm.quality_classifier import (
    FtrlConfig,
    score_quality,
    train_quality_model,
)

SMALL_FTRL = FtrlConfig(feature_bits=14, epochs=3)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    factories = [
        lambda: (prose(rng, 40), 1),
        lambda: (prose(rng, 400), 1),
        lambda: (prose(rng, 40).replace(" ", "$$$ "), 0),
        lambda: (" ".join(prose(rng, 1).split() * 40), 0),
    ]
    return [rng.choice(factories)() for _ in range(count)]


def test_multi_learner_model_detects_low_quality_text_with_unseen_words(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_LEARNER", 80)
    train_set = make_labelled_texts(1, 200)
    test_set = make_labelled_texts(2, 60)
    docs = documents(
        spark, [*enumerate(text for text, _ in train_set), *edge_case_rows()]
    )
    edge_case_labels = [
        (None, 1),
        (0, None),
        (777, 0),
        (9001, 0),
        (9003, 0),
        (9007, 1),
        (9010, 0),
        (9010, 1),
        (9011, 1),
    ]
    labels = frame(
        spark,
        "doc_id bigint, label int",
        [*enumerate(label for _, label in train_set), *edge_case_labels],
    )
    weights = train_quality_model(docs, labels, SMALL_FTRL)

    result = collect_and_check_columns(
        score_quality(
            documents(
                spark, [*enumerate(text for text, _ in test_set), *edge_case_rows()]
            ),
            weights,
        )
    )
    scores = {row.text: row.score for row in result}
    assert len(result) == len(test_set) + len(edge_case_rows())
    assert all(0 <= row.score <= 1 and row.score == scores[row.text] for row in result)
    assert all((scores[text] >= 0.5) == label for text, label in test_set)
    assert scores[None] == scores[""] == pytest.approx(1 / (1 + np.exp(-weights[0])))


def reference_features(text: str) -> dict[tuple, float]:
    words = text.split()
    shapes = [
        ("shape", re.sub(r"[^\W_]+", "w", word), word == previous)
        for previous, word in pairwise([None, *words])
    ]
    counts = Counter([*zip(words), *pairwise(words), *shapes])
    return {
        (): 1,
        **{feature: math.sqrt(count / len(words)) for feature, count in counts.items()},
    }


def reference_scores(
    examples: list[tuple[str, int]], texts: list[str], config: FtrlConfig
) -> list[float]:
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(feature: tuple) -> float:
        thresholded_z = math.copysign(max(abs(z[feature]) - config.l1, 0), z[feature])
        return -thresholded_z / (
            (config.smoothing + math.sqrt(n[feature])) / config.learning_rate
            + config.l2
        )

    def score(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * value
                    for feature, value in reference_features(text).items()
                )
            )
        )

    for text, label in examples:
        error = score(text) - label
        for feature, value in reference_features(text).items():
            updated_n = n[feature] + (error * value) ** 2
            sigma = (
                math.sqrt(updated_n) - math.sqrt(n[feature])
            ) / config.learning_rate
            z[feature], n[feature] = (
                z[feature] + error * value - sigma * compute_weight(feature),
                updated_n,
            )
    return list(map(score, texts))


def test_training_and_scoring_match_reference_without_feature_hashing(spark):
    rng, config, vocabulary = (
        random.Random(3),
        FtrlConfig(epochs=2),
        ["the", "sea,", "moon.", "é", "buy$$$", "#", "1-2"],
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(90)]
    labels = frame(
        spark,
        "doc_id bigint, label int",
        [(doc_id, int("$" not in texts[doc_id])) for doc_id in range(60)],
    )
    docs = documents(spark, list(enumerate(texts)))
    actual = [
        row.score
        for row in sorted(
            score_quality(docs, train_quality_model(docs, labels, config)).collect()
        )
    ]

    epoch_dfs = [
        labels.orderBy(xxhash64(xxhash64(lit(0), "doc_id"), lit(epoch)))
        for epoch in range(2)
    ]
    examples = [
        (texts[doc_id], label)
        for epoch_df in epoch_dfs
        for doc_id, label in epoch_df.collect()
    ]
    assert actual == pytest.approx(reference_scores(examples, texts, config), abs=1e-4)


def test_update_matches_published_ftrl_rule():
    config, (z, n) = FtrlConfig(learning_rate=1, smoothing=1, l1=0.25, l2=1), np.zeros(
        (2, 3)
    )
    config.learn(z, n, np.array([0, 2]), np.array([2.0, 0.2]), label=1)
    assert z.tolist() == pytest.approx([-1, 0, -0.1]) and n.tolist() == pytest.approx(
        [1, 0, 0.01]
    )
    assert config.weights(z, n).tolist() == pytest.approx([0.75 / 3, 0, 0])


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    weights = train_quality_model(
        empty_df, frame(spark, "doc_id bigint, label int", [(1, 0)]), SMALL_FTRL
    )
    assert not collect_and_check_columns(score_quality(empty_df, weights))
    assert (
        score_quality(documents(spark, [(1, "some words")]), weights).first().score
        == 0.5
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 3 == 1

    labels = pq.read_table(f"{sample_dir('sf0.01')}/labels.parquet").to_pandas()
    true_labels = dict(zip(labels.doc_id, labels.quality))
    flipped_labels = labels.quality ^ labels.doc_id.map(is_held_out).astype(int)
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_dir('sf0.01')}/documents.parquet"
    )

    result = queries.quality_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in result
    )
    correct = [
        row.predicted == true_labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(correct) >= 0.98 * len(correct)
    expected_weights = queries.quality_model(spark, sample_dir("sf0.01"))
    np.testing.assert_allclose(
        queries.quality_model(spark, str(tmp_path)),
        expected_weights,
        rtol=1e-6,
        atol=1e-12,
    )

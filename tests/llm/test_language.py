"""Test language identification against a reference scorer and on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_and_check_columns, documents, edge_case_rows, prose
from tests.support import assert_same_rows, sample_dir
from vigilist.llm import queries
from vigilist.llm.language import identify_language, train_language_model

# Synthetic languages that differ only in their letter frequencies.
ALPHABETS_BY_LANGUAGE = {"aa": "aaaabcdeé", "bb": "abbbbcdeß", "cc": "abccccdeж"}


def features(word: str, order: int) -> list[str]:
    padded = word if order == 1 else f" {word} "
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_scores(training: list[tuple], texts: list[str]) -> list[dict[str, float]]:
    counts = defaultdict(Counter)
    for _, text, lang in training:
        for order in range(6):
            counts[order, lang].update(
                feature for word in text.split() for feature in features(word, order)
            )
    weights = defaultdict(dict)
    for (order, lang), feature_counts in counts.items():
        total = feature_counts.total()
        max_total = max(counts[order, other].total() for other in ALPHABETS_BY_LANGUAGE)
        for feature, count in feature_counts.items():
            weights[order, feature][lang] = math.log(count / total * 10 * max_total)

    def score_word(word: str, lang: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            if matches := [
                weights[order, feature]
                for feature in features(word, order)
                if (order, feature) in weights
            ]:
                return sum(entry.get(lang, 0) for entry in matches) / len(matches)
        return 0

    tokenized = [re.findall(r"[^\W\d_]+", text.lower()) for text in texts]
    return [
        {
            lang: sum(score_word(word, lang) for word in tokens) / len(tokens)
            for lang in ALPHABETS_BY_LANGUAGE
        }
        for tokens in tokenized
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (doc_id, prose(rng, 100, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 15)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [(1, None, "aa"), (2, "123", "zz"), *edge_case_rows()]
    return train_language_model(documents(spark, training + invalid_rows))


@pytest.mark.parametrize("broadcast", [10**6, 2000, 0])
def test_scores_match_reference_backoff_regardless_of_broadcast_size(
    spark, training, model, broadcast
):
    rng = random.Random(2)
    texts = [
        prose(rng, rng.randint(1, 3), "abcdeéßжxyzAÉ-7") + " d" for _ in range(150)
    ]
    result = sorted(
        collect_and_check_columns(
            identify_language(
                documents(spark, list(enumerate(texts))), model, broadcast
            )
        )
    )
    for row, scores in zip(result, reference_scores(training, texts), strict=True):
        assert scores[row.lang_pred] == pytest.approx(max(scores.values()), rel=1e-5)
        assert row.score == pytest.approx(
            math.exp(scores[row.lang_pred]) / sum(map(math.exp, scores.values())), 1e-4
        )


@pytest.mark.parametrize("broadcast", [10**6, 2000])
def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(
    spark, model, broadcast
):
    docs = documents(spark, [(1, "12 %́"), (2, "שלום"), *edge_case_rows()])
    result = collect_and_check_columns(identify_language(docs, model, broadcast))
    assert len(result) == 2 + len(edge_case_rows())
    for row in result:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    assert_same_rows(
        [(row.lang_pred, row.score) for row in result if row.doc_id == 2],
        [("aa", 1 / 3)],
    )


def test_empty_input_returns_empty_result_and_empty_model_predicts_undetermined(
    spark, model
):
    empty_df = documents(spark, [])
    assert not collect_and_check_columns(
        identify_language(empty_df, model, broadcast_entries=10)
    )
    model = train_language_model(empty_df)
    assert not collect_and_check_columns(identify_language(empty_df, model))
    assert (
        identify_language(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )


def test_rare_word_identifies_high_resource_language_among_eighty_languages(spark):
    rng = random.Random(3)
    alphabets = {
        f"l{index:02}": "".join(rng.sample("abcdefghijklmnopqrstuvwxy", 5))
        for index in range(78)
    }
    training = [
        (0, prose(rng, 300, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    training += [
        (1, "ääää öööö " * 400_000 + "zzzzzzz", "large"),
        (2, "zzzzzz zzzzzzzz", "lookalike"),
    ]
    texts = [
        (0, prose(rng, 40, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    texts += [(1, "zzzzzzz", "large"), (2, "zzzzzzzzz", "lookalike")]
    model = train_language_model(documents(spark, training))
    result = identify_language(
        documents(spark, texts), model, broadcast_entries=5000
    ).collect()
    assert len(model.languages) == len(result) == 80
    assert not [
        (alphabets.get(row.lang), alphabets.get(row.lang_pred))
        for row in result
        if row.lang_pred != row.lang
    ]


def test_mixed_language_text_scores_lower_than_monolingual_text(spark, model):
    text_a, text_b = (
        prose(random.Random(4), 500, ALPHABETS_BY_LANGUAGE[lang])
        for lang in ("aa", "bb")
    )
    monolingual, mixed = sorted(
        identify_language(
            documents(spark, [(1, text_a), (2, f"{text_a} {text_b}")]), model
        ).collect()
    )
    assert mixed.score < 0.5 and 0.75 < monolingual.score < 1


def test_identifies_language_of_held_out_documents(spark):
    sample = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist()
    labels = {row["doc_id"]: row["lang"] for row in sample}
    result = queries.document_languages(spark, sample_dir("sf0.01")).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)

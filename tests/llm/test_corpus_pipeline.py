"""End-to-end pipeline tests on sample documents with injected test cases. The injected junk text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns, words
from tests.support import assert_same_rows, sample_dir
from vigilist.sources.scratch import pin

ORIGINAL, COPY, NEAR_COPY, QUOTING, ALL_QUOTE, JUNK = range(5000, 5006)


@pytest.fixture(scope="module")
def planted():
    """Return the input rows and the non-quoted words of the ``QUOTING`` document.

    The rows combine the sample, synthetic documents generated from its vocabulary, and the edge cases.
    """
    sample = pq.read_table(
        f"{sample_dir('sf0.001')}/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    rows = [tuple(row.values()) for row in sample.to_pylist()]
    rng = random.Random(1)
    vocabulary = [
        word
        for _, text, lang, _ in rows
        if lang == "en"
        for word in words(text)
        if word.isalpha()
    ]
    original = rng.choices(vocabulary, k=400)
    unquoted = rng.choices(vocabulary, k=200)
    texts = {
        ORIGINAL: original,
        COPY: original,
        NEAR_COPY: [*original[:200], "changed", *original[201:]],
        QUOTING: unquoted[:100] + original[50:110] + unquoted[100:],
        ALL_QUOTE: original[100:180],
        JUNK: [f"{word}$$$" for word in unquoted],
    }
    return (
        rows
        + [(doc_id, " ".join(text), "en", "src1") for doc_id, text in texts.items()]
        + edge_case_rows(),
        unquoted,
    )


@pytest.fixture(scope="module")
def results(spark, planted):
    """Run the stages in order and return their output rows, keyed by stage name."""
    docs = documents(spark, planted[0])
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = pin(stage(spark, docs, sample_dir("sf0.001")))
        rows_by_stage[name] = docs.collect()
        docs = with_conflicting_columns(docs)
    return rows_by_stage


def get_injected_ids(rows) -> set[int]:
    return {row.doc_id for row in rows} & set(range(ORIGINAL, JUNK + 1))


def test_intermediate_stages_return_document_columns(results):
    *intermediate_results, _ = results.values()
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in intermediate_results
    )


def test_removes_low_quality_documents_then_duplicates(results):
    assert get_injected_ids(results["quality_classifier"]) == {
        ORIGINAL,
        COPY,
        NEAR_COPY,
        QUOTING,
        ALL_QUOTE,
    }
    assert get_injected_ids(results["near_dedup"]) == {ORIGINAL, QUOTING, ALL_QUOTE}
    assert (
        max(
            Counter(
                row.text for row in results["near_dedup"] if row.text is not None
            ).values()
        )
        == 1
    )


def test_substring_dedup_keeps_only_first_occurrence(results, planted):
    texts = {row.doc_id: row.text for row in results["substring_dedup"]}
    assert (
        len(words(texts[ORIGINAL])) == 400
        and words(texts[QUOTING]) == planted[1]
        and ALL_QUOTE not in texts
    )
    assert all(
        row.n_chars == len(row.text)
        for row in results["substring_dedup"]
        if row.text is not None
    )


def test_mix_samples_deduplicated_rows_and_is_encoded_losslessly(results):
    row_counts = Counter(results["mixing"])
    assert (
        set(row_counts) < set(results["substring_dedup"])
        and max(row_counts.values()) == 2
    )
    encoded = [
        (row.doc_id, bool(row.piece_ids), row.lossless)
        for row in results["sentencepiece"]
    ]
    assert_same_rows(encoded, [(row.doc_id, True, True) for row in results["mixing"]])


def test_encoding_differs_per_occurrence_but_is_deterministic(spark, results):
    long_encodings = [
        (row.doc_id, *row.piece_ids)
        for row in results["sentencepiece"]
        if len(row.piece_ids) > 100
    ]
    assert (
        len(set(long_encodings))
        == len(long_encodings)
        > len({doc_id for doc_id, *_ in long_encodings})
    )
    rerun = corpus_pipeline.encode_to_pieces(
        spark, documents(spark, results["mixing"][::-1]), sample_dir("sf0.001")
    )
    assert sorted(map(str, rerun.collect())) == sorted(
        map(str, results["sentencepiece"])
    )


@pytest.mark.parametrize(
    "name, lost",
    [("near_dedup", [9004, 9010]), ("substring_dedup", []), ("sentencepiece", [])],
)
def test_stage_preserves_edge_case_rows_except_duplicates(spark, name, lost):
    rows = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, edge_case_rows()), sample_dir("sf0.001")
    ).collect()
    assert Counter(row.doc_id for row in rows) + Counter(lost) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(
        row.lossless if name == "sentencepiece" else row[:2] in edge_case_rows()
        for row in rows
    )


def test_classifier_treats_duplicates_consistently_and_null_text_as_empty(spark):
    filtered = corpus_pipeline.keep_good_documents(
        spark, documents(spark, edge_case_rows()), sample_dir("sf0.001")
    )
    id_counts = Counter(row.doc_id for row in filtered.collect())
    assert (
        id_counts[9010] in (0, 2)
        and id_counts[9001] == id_counts[9002] == id_counts[9003] == id_counts[9004]
    )


def test_mix_includes_null_language_and_source_but_excludes_blank_texts(spark):
    rows = corpus_pipeline.mix_to_target_weights(
        spark, documents(spark, edge_case_rows()), sample_dir("sf0.001")
    ).collect()
    assert rows and all(words(row.text) for row in rows)


def test_empty_input_returns_empty_result(spark, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir('sf0.001')}/{name}").empty_table(),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

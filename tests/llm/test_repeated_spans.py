"""Test substring deduplication against Python and SQL reference implementations."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from tests.llm.corpus import (
    assert_matches_sql,
    collect_and_check_columns,
    documents,
    edge_case_rows,
    prose,
    words,
)
from tests.support import sample_dir
from vigilist.llm import expected_sql, queries, repeated_spans
from vigilist.llm.repeated_spans import remove_repeated_spans


def reference_removed_positions(
    ordered_texts: list[str | None], window: int
) -> list[set[int]]:
    seen, removed = set(), []
    for tokens in map(words, ordered_texts):
        removed.append(set())
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def test_removed_spans_match_reference_in_doc_id_order(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_HASHING_BYTES", 2000)
    monkeypatch.setattr(repeated_spans, "_WINDOWS_BETWEEN_SORTS", 0)
    rng = random.Random(1)
    passage = prose(rng, 30)
    rows = [
        (doc_id, f"{prose(rng, 9)}\n{passage}  {prose(rng, 3)}")
        for doc_id in rng.sample(range(500), 40)
    ]
    rows += [
        (doc_id, " ".join(rng.choices("xyz", k=rng.randrange(60))))
        for doc_id in range(500, 540)
    ]
    rows += [
        (600, "again " * 100),
        (None, passage),
        (601, f"a {passage}"),
        (601, f"b {passage}"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)

    distinct_docs = docs.select("doc_id", "text").distinct()
    sorted_rows = distinct_docs.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    ).collect()
    removed_by_doc = dict(
        zip(
            map(tuple, sorted_rows),
            reference_removed_positions([row.text for row in sorted_rows], window=6),
        )
    )
    input_df = docs.withColumns({"original": col("text"), "N_Removed": lit("stale")})
    result = collect_and_check_columns(
        remove_repeated_spans(input_df, window=6, passes=3)
    )
    assert len(result) == len(rows)
    for row in result:
        removed = removed_by_doc[row.doc_id, row.original]
        assert [
            pos for start, stop in row.removed_spans for pos in range(start, stop)
        ] == sorted(removed)
        assert not any(stop in removed for _, stop in row.removed_spans)
        assert words(row.text) == [
            word for pos, word in enumerate(words(row.original)) if pos not in removed
        ]
        assert row.n_removed == len(removed) and (removed or row.text == row.original)
    assert [row.text for row in result if row.doc_id == 600] == ["again "]


def test_empty_input_returns_no_rows(spark):
    assert not collect_and_check_columns(remove_repeated_spans(documents(spark, [])))


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_repeated_spans(spark.range(0), window=0)


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.repeated_span_removal(spark, data_dir),
        expected_sql.REPEATED_SPAN_REMOVAL,
        data_dir,
    )

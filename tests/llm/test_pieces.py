"""Test encoding against SentencePiece, and BPE dropout with encode/decode round trips."""

import os
import random
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import collect_and_check_columns, documents, edge_case_rows
from tests.support import assert_same_rows, sample_dir
from vigilist.llm import merge_dropout, queries
from vigilist.llm.pieces import (
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    load_vocabulary,
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return load_vocabulary(model_path)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        "".join(rng.choices("the  ing.\n\t=-1é日😀\x00<s>", k=rng.randrange(200)))
        for _ in range(100)
    ]
    texts += [" ", " " * 300 + "indented", "<s> <0x41> </s>", "nowhere" * 100]
    return documents(spark, [*enumerate(texts), *edge_case_rows()])


def test_ids_match_sentencepiece_without_dropout(docs, vocabulary, model_path):
    model = SentencePieceProcessor(model_file=model_path)
    for row in collect_and_check_columns(encode_pieces(docs, vocabulary, dropout=0)):
        if row.text is None:
            assert row.piece_ids is None
        elif "▁" not in row.text:
            assert row.piece_ids == model.encode(row.text)


def test_higher_dropout_yields_more_pieces_and_stays_lossless(
    docs, vocabulary, model_path
):
    model = SentencePieceProcessor(model_file=model_path)
    piece_counts = []
    for dropout in (0, 0.1, 0.5, 1):
        rows = collect_and_check_columns(
            decode_pieces(encode_pieces(docs, vocabulary, dropout), vocabulary)
        )
        assert all(row.decoded == row.text for row in rows)
        assert all(model.decode(row.piece_ids) == row.text for row in rows if row.text)
        piece_counts.append(sum(len(row.piece_ids or []) for row in rows))
    assert piece_counts == sorted(set(piece_counts))
    assert all(
        len(row.piece_ids) == len(row.text) + 1
        for row in rows
        if row.text and row.text.isascii()
    )


def test_encode_and_verify_returns_same_ids_and_detects_lossy_round_trip(
    spark, docs, vocabulary
):
    verified = collect_and_check_columns(encode_and_verify(docs, vocabulary))
    assert [row[:-1] for row in verified] == encode_pieces(docs, vocabulary).collect()
    assert all(row.lossless for row in verified)
    corrupted_vocabulary = replace(vocabulary, surfaces=vocabulary.surfaces[::-1])
    assert (
        not encode_and_verify(
            documents(spark, [(1, "some words")]), corrupted_vocabulary
        )
        .first()
        .lossless
    )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, vocabulary
):
    docs = documents(spark, [(doc_id, "segmentation " * 30) for doc_id in range(10)])

    def collect_piece_ids(df, seed):
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in encode_pieces(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_piece_ids(docs, seed=1)
    assert baseline == collect_piece_ids(docs.coalesce(1), seed=1)
    assert len({*baseline.values(), *collect_piece_ids(docs, seed=2).values()}) == 20


def reference_bpe_dropout(
    symbols: list[int], keys: list[int], table: merge_dropout.MergeTable, dropout: float
) -> list[int]:
    """Repeatedly merge the best-ranked pair not skipped by hash-based dropout, rescanning the list each time."""
    pieces = list(zip(symbols, keys))
    while True:
        candidates = []
        for position, ((left, key), (right, _)) in enumerate(pairwise(pieces)):
            if (pair := merge_dropout.pair_key(left, right)) in table.pairs:
                merge_index = table.pairs.get_loc(pair)
                if key * int(table.salt[merge_index]) % 2**64 >= dropout * 2**64:
                    candidates.append(
                        (
                            table.rank[merge_index],
                            position,
                            int(table.merged[merge_index]),
                            key,
                        )
                    )
        if not candidates:
            return [symbol for symbol, _ in pieces]
        _, position, *merged = min(candidates)
        pieces[position : position + 2] = [merged]


def test_vectorized_and_sequential_merges_match_reference(vocabulary, monkeypatch):
    runs = [" internationalisation", " the", "a", "        ", " " + "banana" * 9] * 40
    symbols = np.array(
        [vocabulary.characters[ord(character)] for character in "".join(runs)]
    )
    starts = np.cumsum([0, *map(len, runs[:-1])])
    keys = np.random.default_rng(1).integers(2**64, size=len(symbols), dtype=np.uint64)
    args = symbols, keys, starts, merge_dropout.MergeTable.of(*vocabulary.merges), 0.3
    vectorized = merge_dropout.merge_runs(*args)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", ())
    assert merge_dropout.merge_runs(*args).tolist() == vectorized.tolist()
    for run_symbols, run_keys, merged in zip(
        *(np.split(array, starts[1:]) for array in (symbols, keys, vectorized))
    ):
        expected = reference_bpe_dropout(
            run_symbols.tolist(), run_keys.tolist(), *args[3:]
        )
        assert merged[merged != merge_dropout.TOMBSTONE].tolist() == expected


def test_decode_skips_special_and_invalid_ids(spark, vocabulary):
    letter_id = vocabulary.characters[ord("a")]
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = spark.createDataFrame(
        [([1, letter_id, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "piece_ids array<int>",
    )
    assert_same_rows(
        decode_pieces(ids_df, vocabulary).select("decoded"), [("a",), ("�",)]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not collect_and_check_columns(
        decode_pieces(encode_pieces(documents(spark, []), vocabulary), vocabulary)
    )


def test_query_encodes_all_documents_losslessly(spark):
    rows = queries.piece_round_trip(spark, sample_dir("sf0.001")).collect()
    assert (
        len(rows)
        == pq.read_metadata(f"{sample_dir('sf0.001')}/documents.parquet").num_rows
    )
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)

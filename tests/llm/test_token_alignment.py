"""Tests for token alignment against a reference using whole-text encoding and byte overlap. All texts are synthetic."""

import hashlib
import json
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import collect_and_check_columns, documents, edge_case_rows, prose
from tests.support import assert_same_rows, sample_dir
from vigilist.llm.frames import settle
from vigilist.llm.queries import token_alignments
from vigilist.llm.token_alignment import (
    align_tokens,
    count_id_pairs,
    score_alignments,
    unpack_alignments,
)
from vigilist.llm.tokenizer_files import Encoder, TokenizerFile, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "à",
]
EDGE_CASE_FRAGMENTS += [
    "12",
    ".",
    ";",
    "😀",
    "語",
    "\x00",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files():
    return [
        read_tokenizer(get_tokenizer_path(name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


@cache
def plain_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Return the reference alignment: both tokenizers' token IDs, the linked positions and the serialized groups."""
    hf_tokenizer, sp_tokenizer = libraries()
    encoding_a = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text or "")
    pieces = [
        (sp_tokenizer.is_byte(i), sp_tokenizer.id_to_piece(i).replace("▁", " "))
        for i in ids_b
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], ""
    byte_to_token_a, byte_to_token_b = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (encoding_a.tokens, piece_bytes)
    )
    shared_boundaries = sorted(
        set(accumulate(map(len, encoding_a.tokens)))
        & set(accumulate(map(len, piece_bytes)))
    )
    tokenizations = (encoding_a.ids, byte_to_token_a), (ids_b, byte_to_token_b)
    groups = [
        "|".join(
            ",".join(map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1]))
            for ids, byte_to_token in tokenizations
        )
        for start, end in pairwise([0, *shared_boundaries])
    ]
    return (
        encoding_a.ids,
        ids_b,
        sorted(set(zip(byte_to_token_a, byte_to_token_b))),
        ";".join(groups),
    )


def reference_scores(texts: list[str | None]) -> list[tuple]:
    alignments = [plain_alignment(text) for text in texts]
    pairs_by_doc = [
        [(ids_a[i], ids_b[j]) for i, j in links]
        for ids_a, ids_b, links, _ in alignments
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = {id_a: count for (id_a, _), count in reversed(counts.most_common())}
    return [
        (len(ids_a), len(ids_b), groups.count("|"), len(pairs))
        + (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            groups,
        )
        for (ids_a, ids_b, _, groups), pairs in zip(alignments, pairs_by_doc)
    ]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        *enumerate(
            make_edge_case_texts(100) + [prose(rng, 80, "aeinrsté") for _ in range(40)]
        ),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def aligned(spark, files, rows):
    return settle(align_tokens(documents(spark, rows), *files))


def test_per_word_encoding_matches_whole_text_encoding(files):
    encoder = Encoder(files)
    for texts in (
        make_edge_case_texts(6000),
        [None, ""],
        ["a ▁b c", "a c", " ", "a "],
        make_edge_case_texts(3000),
    ):
        actual = zip(
            *(ids.to_pylist() for ids in encoder(pa.array(texts, pa.string())))
        )
        assert list(actual) == [plain_alignment(text)[:2] for text in texts]


def test_encodes_whole_texts_when_tokenizer_merges_across_spaces(files):
    config = json.loads(files[0].content)
    config["pre_tokenizer"]["use_regex"] = False
    config_json = json.dumps(config)
    texts = [text for text in make_edge_case_texts(300) if "<|" not in text]
    expected = [
        Tokenizer.from_str(config_json).encode_batch([f" {text}" for text in texts])
    ]
    actual = Encoder([TokenizerFile(True, config_json.encode())])(pa.array(texts))
    assert [ids.to_pylist() for ids in actual] == [
        [encoding.ids for encoding in batch] for batch in expected
    ]


def test_links_tokens_with_overlapping_byte_ranges(aligned, rows):
    unpacked = collect_and_check_columns(unpack_alignments(aligned))
    actual = [
        (row.doc_id, (row.ids_a, row.ids_b, list(map(tuple, row.links))))
        for row in unpacked
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, plain_alignment(text)[:3]) for doc_id, text in rows), key=str
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 300, 0])
def test_scores_match_reference_regardless_of_broadcast_limit(
    aligned, rows, broadcast_pairs
):
    scored = collect_and_check_columns(
        score_alignments(aligned, count_id_pairs(aligned), broadcast_pairs)
    )
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    expected = [
        (doc_id, *scores)
        for (doc_id, _), scores in zip(
            rows, reference_scores([text for _, text in rows])
        )
    ]
    assert_same_rows([[row[name] for name in columns] for row in scored], expected)


@pytest.mark.parametrize("few", [[], [(1, None), (2, "")]])
def test_input_without_tokens_scores_zero(spark, files, few):
    aligned = align_tokens(documents(spark, few), *files)
    scored = score_alignments(aligned, count_id_pairs(aligned))
    assert_same_rows(
        scored.select("doc_id", "n_links", "count_sum", "groups"),
        [(row[0], 0, 0, "") for row in few],
    )


def test_query_matches_reference_on_sample_data(spark):
    sample = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet").to_pydict()
    expected = [
        (doc_id, *scores, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*scores, groups) in zip(
            sample["doc_id"], reference_scores(sample["text"])
        )
    ]
    assert_same_rows(token_alignments(spark, sample_dir("sf0.001")), expected)

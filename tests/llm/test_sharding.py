"""Tests for the sharding guarantees: balanced sizes, contiguous slots and a small edge cut."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_and_check_columns, documents, edge_case_rows, prose
from tests.support import assert_same_rows, frame, sample_dir
from vigilist.llm import cli, queries, sharding
from vigilist.llm.sharding import (
    ShardPlan,
    assign_shards,
    build_duplicate_links,
    select_moves_within_quota,
)


def shard_sizes(rows) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 16
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return [sizes[shard] for shard in range(len(sizes))]


def test_colocates_communities_without_unlinked_documents_as_filler(spark):
    rng, community_size = random.Random(1), 25
    links = [
        (a, a // community_size * community_size + rng.randrange(community_size))
        for a in range(1000)
        for _ in range(4)
    ]
    links += [(rng.randrange(1000), rng.randrange(1000)) for _ in range(100)]
    docs = documents(spark, [(doc_id, prose(rng, 10)) for doc_id in range(1000)])
    edge_case_links = [(1, None), (2, 2), (3, 5000), *links[:9]]
    config = ShardPlan(4, slack=0.05, max_steps=5)
    result = collect_and_check_columns(
        assign_shards(
            docs, frame(spark, "a int, b bigint", links + edge_case_links), config
        )
    )

    sizes = shard_sizes(result)
    shard_by_doc = {row.doc_id: row.shard for row in result}
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.05)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.25 * len(links)


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(2)
    duplicate_texts = [prose(rng, 200) for _ in range(30)]
    texts = (
        [prose(rng, 200)] * 600
        + duplicate_texts * 3
        + [prose(rng, rng.randint(1, 400)) for _ in range(900)]
    )
    rows = [*zip(rng.sample(range(9000), len(texts)), texts), *edge_case_rows()]
    docs = documents(spark, rows)
    result = collect_and_check_columns(
        assign_shards(docs, build_duplicate_links(docs), ShardPlan(6))
    )

    assert_same_rows([row[:2] for row in result], rows)
    sizes = shard_sizes(result)
    assert sizes == pytest.approx([sum(sizes) / 6] * 6, rel=0.02)
    assert (
        sum(
            len({row.shard for row in result if row.text == text}) == 1
            for text in duplicate_texts
        )
        >= 24
    )


def test_edge_cut_of_small_graph_matches_minimum_bisection(spark):
    links = [*combinations(range(5), 2), *combinations(range(5, 10), 2), (4, 9)]
    docs = documents(spark, [(doc_id, "text") for doc_id in range(14)])
    config = ShardPlan(2, slack=0, tolerance=-1)
    assignments = assign_shards(
        docs, frame(spark, "a int, b int", links), config
    ).collect()

    def count_cut_edges(doc_ids) -> int:
        return sum((a in doc_ids) != (b in doc_ids) for a, b in links)

    first_shard = [row.doc_id for row in assignments if row.shard == 0]
    assert len(first_shard) == 7 and count_cut_edges(first_shard) == min(
        map(count_cut_edges, combinations(range(14), 7))
    )


def test_single_step_evaluates_all_candidate_moves_across_512_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_PANEL_NODES_PER_SHARD", 100)
    docs = spark.range(800_000).select(
        col("id").alias("doc_id"), lit("text").alias("text")
    )
    links = spark.range(500_000).select(
        col("id").alias("a"), col("id").bitwiseXOR(1).alias("b")
    )
    assignments = (
        assign_shards(docs, links, ShardPlan(512, max_steps=1))
        .select("doc_id", "shard")
        .toArrow()
    )
    shard_by_doc = assignments.sort_by("doc_id")["shard"].to_numpy()
    assert (shard_by_doc[:500_000:2] == shard_by_doc[1:500_000:2]).all()
    assert list(Counter(shard_by_doc.tolist()).values()) == pytest.approx(
        [800_000 / 512] * 512, rel=0.01
    )


def test_manifest_colocates_duplicates_in_40_balanced_shards_without_shuffling_text(
    spark, capsys
):
    sample = pq.read_table(f"{sample_dir('sf0.1')}/documents.parquet").to_pydict()
    manifest = queries.shard_manifest(spark, sample_dir("sf0.1"))
    manifest.explain("formatted")
    assert not re.search(r"Exchange\nInput .*\b(text|row)#", capsys.readouterr().out)

    shard_by_doc, sizes = {}, Counter()
    for row in manifest.collect():
        shard_by_doc[row.doc_id] = row.shard
        sizes[row.shard] += row["size"]
    assert list(sizes.values()) == pytest.approx([sizes.total() / 40] * 40, rel=0.01)
    assert len(
        set(zip(sample["text"], map(shard_by_doc.get, sample["doc_id"])))
    ) == len(set(sample["text"]))


@pytest.mark.parametrize(
    ("moves", "filler", "granted"),
    [
        ([(0, 1, 40, 1), (1, 2, 40, 1), (2, 0, 40, 1)], 0, 3),
        ([(0, 1, 8, 9), (2, 1, 8, 1)], 0, 1),
        ([(0, 1, 8, 9), (0, 2, 8, 1)], 0, 1),
        ([(0, 1, 50, 1), (0, 2, 50, 1)], 150, 2),
    ],
    ids=[
        "a cycle needs no room",
        "the better move gets the room",
        "no shard is drained",
        "filler makes room",
    ],
)
def test_quotas_limit_moves(moves, filler, granted):
    candidate_moves = pa.table(
        list(map(list, zip(*moves))), ["shard", "target", "size", "gain"]
    )
    selected_moves, loads = select_moves_within_quota(
        candidate_moves, [100, 100, 100], filler, slack=0.1
    )
    assert selected_moves == candidate_moves[:granted] and sum(loads) == 300


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert not collect_and_check_columns(
        assign_shards(empty_df, build_duplicate_links(empty_df), ShardPlan(3))
    )


def test_written_shards_match_manifest_in_slot_order(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    cli.main(
        [
            "shard",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "shards"),
            "--shards",
            "3",
        ]
    )
    manifest = sorted(
        queries.shard_manifest(spark, data_dir, shards=3).collect(),
        key=lambda row: row.slot,
    )
    for shard in range(3):
        stored_rows = pq.read_table(
            sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ).to_pylist()
        expected = [
            (row.doc_id, row["size"], row.text_crc32)
            for row in manifest
            if row.shard == shard
        ]
        encoded = [(row["doc_id"], row["text"].encode()) for row in stored_rows]
        assert [
            (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
        ] == expected

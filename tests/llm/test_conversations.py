"""Conversation repair against a plain search. All chat turns here are made up, and broken on purpose."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tests.llm.corpus import with_conflicting_columns
from tests.llm.plain_repair import (
    VALID_ROLE_SEQUENCE,
    find_min_cost_repair,
    reference_report,
)
from tests.support import assert_same_rows, frame, largest_partition_share
from vigilist.llm import audit_trails
from vigilist.llm.audit_trails import Trail, find_min_cost_paths
from vigilist.llm.conversation_edits import (
    CLOSING,
    END,
    START,
    EditCosts,
    build_step_transitions,
)
from vigilist.llm.conversations import repair_conversations, build_repair_reports

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "agent", "User", "", None]
)
ENDINGS = [".", ".", "!", "? \n", "", ",", ".\xa0"]


def make_messages_df(spark, conversations: dict):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    random.Random(0).shuffle(rows)
    df = frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_conflicting_columns(
        df.withColumns(dict.fromkeys(("key", "part", "cost", "messages"), lit("x")))
    )


def make_malformed_conversation(rng: random.Random, length: int) -> list[tuple]:
    def make_text() -> str | None:
        return (
            rng.choice([None, "", " \t"])
            if rng.random() < 0.1
            else f"t{rng.randrange(length)}{rng.choice(ENDINGS)}"
        )

    turns = [None, *range(-2, 2 * length)]
    messages = [
        (rng.choice(turns), rng.choice(ROLES), make_text()) for _ in range(length)
    ]
    return messages + rng.choices(messages, k=length // 6)


@pytest.mark.parametrize("modulus", [2**61 - 1, 3, 1])
def test_trails_sort_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "_MODULUS", modulus)
    rng, trails = random.Random(modulus), [Trail()]
    for _ in range(150):
        trails.append(
            rng.choice(trails).extended(
                rng.choices([0, 0, 0, 1], k=rng.choice([1, 2, 17]))
            )
        )
    decoded = [(trail, trail.symbols()) for trail in trails]
    assert all(
        (a < b) == (a_symbols < b_symbols)
        for (a, a_symbols), (b, b_symbols) in product(decoded, repeat=2)
    )


def test_min_cost_path_matches_reference_for_all_short_conversations():
    transitions = build_step_transitions(EditCosts())
    for steps in (
        steps for length in range(5) for steps in product("suaoUAx", repeat=length)
    ):
        texts = [
            "" if step == "x" else f"{index}" + "." * step.islower()
            for index, step in enumerate(steps)
        ]
        cost, trail = find_min_cost_paths(
            START, [transitions[step] for step in (*steps, CLOSING)]
        )[END]
        expected = find_min_cost_repair(
            [(0, step.lower(), text) for step, text in zip(steps, texts)]
        )
        assert (cost, bytes(trail.symbols()).decode()) == expected[:2]


@pytest.mark.parametrize("part_size", [512, 5])
def test_reports_match_reference_regardless_of_part_size(spark, part_size):
    rng = random.Random(2)
    conversations = {
        conv_id: make_malformed_conversation(rng, rng.randint(1, 14))
        for conv_id in range(300)
    }
    conversations |= {
        None: make_malformed_conversation(rng, 20),
        2**63 - 1: make_malformed_conversation(rng, 100),
        -1: [(3, "user", "Again.")] * 23,
        -2: [(turn, "assistant", f"{turn}.") for turn in range(40)],
        -3: [(None, None, None)] * 7,
        -4: [(0, "user", "long " * 400_000 + "?"), (1, "assistant", "😀\x00.")],
    }
    reports = build_repair_reports(
        repair_conversations(
            make_messages_df(spark, conversations), part_size=part_size
        )
    )
    assert_same_rows(
        reports,
        [
            (conv_id, *reference_report(messages))
            for conv_id, messages in conversations.items()
        ],
    )


def test_repaired_messages_record_provenance(spark):
    messages = [(0, "system", "Be brief."), (1, "assistant", "Hi."), (2, "user", "")]
    messages += [(5, "user", "Why?"), (6, "user", "So.")]
    extremes = [(-(2**63), "user", "a."), (2**63 - 1, "assistant", "b.")]
    first, second = (
        repair_conversations(make_messages_df(spark, {1: messages, 2: extremes}))
        .orderBy("conv_id")
        .collect()
    )
    assert (first.audit, first.cost, first.gaps, first.illegal, second.gaps) == (
        "KIKDKR",
        10,
        2,
        3,
        None,
    )
    assert list(map(tuple, first.messages)) == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hi.", "K"),
        (5, "user", "Why?", "K"),
        (6, "assistant", "So.", "R"),
    ]
    high_rerole_cost_df = repair_conversations(
        make_messages_df(spark, {1: messages}), EditCosts(rerole=100, insert=1)
    )
    assert high_rerole_cost_df.first().audit == "KIKDKIKI"


def test_large_conversation_is_distributed_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    role = when(F.hash("id") % 2 == 0, "user").otherwise("assistant").alias("role")
    text = concat((col("id") % 25_000).cast("string"), lit(".")).alias("text")
    messages = spark.range(30_000).select(
        lit(1).alias("conv_id"), col("id").alias("turn"), role, text
    )
    parts = repair_conversations(messages)
    rows = parts.orderBy("part").collect()
    assert len(rows) == rows[0].parts == 59 and largest_partition_share(parts) < 0.35
    assert VALID_ROLE_SEQUENCE.fullmatch(
        "".join(message.role[0] for row in rows for message in row.messages)
    )


def test_empty_input_returns_empty_result(spark):
    assert build_repair_reports(
        repair_conversations(make_messages_df(spark, {}))
    ).isEmpty()

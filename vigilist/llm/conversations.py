"""Detect structural defects in conversations and repair them with minimum-cost edits.

Spark sorts the messages, detects defects and applies the edits; only a one-character code per message is passed
to the search in ``conversation_edits``. Message text is shuffled once.

Conversation lengths can be arbitrarily skewed, so long conversations are split into parts. Each part computes
its transition cost between every pair of states, a tree reduction resolves the states at the part boundaries,
and each part is then repaired independently. The result is identical to searching the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    rtrim,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from vigilist.llm.audit_trails import Transition, find_min_cost_paths
from vigilist.llm.conversation_edits import (
    AFTER_USER,
    CLOSING,
    DISPOSABLE,
    END,
    OTHER_ROLE,
    START,
    EditCosts,
    compose_transitions,
    states_along,
    build_step_transitions,
)
from vigilist.llm.frames import fingerprint, evaluate_once, settle
from vigilist.operators.joins import skew_join, repartition_for_fanout
from vigilist.operators.sequences import number_rows

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ("turn", "role", "text")
_PART_COLUMNS = ("key", "part", "parts")
_TRANSITION_TYPE = pa.struct(
    {
        "source": pa.int32(),
        "target": pa.int32(),
        "cost": pa.int64(),
        "symbols": pa.list_(pa.int32()),
    }
)
_TRANSITIONS_DDL = (
    "array<struct<source: int, target: int, cost: bigint, symbols: array<int>>>"
)


def _initial(role: Column) -> Column:
    letter = substring(role, 1, 1)
    return when(letter.isin(*"sua"), letter).otherwise(OTHER_ROLE)


def _check_adjacent_messages(previous: Column, current: Column) -> dict[str, Column]:
    """Count the missing turns between two adjacent messages and flag an illegal role transition."""
    turn_diff = current["turn"].cast("decimal(20)") - previous["turn"]
    is_legal = concat(_initial(previous["role"]), _initial(current["role"])).isin(
        "su", "ua", "au"
    )
    return {
        "gaps": greatest(turn_diff - 1, lit(0)),
        "illegal": (isnotnull(previous) & ~is_legal).cast("bigint"),
    }


def _summarize_parts(messages: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its sorted ``messages``, encoded ``steps`` and defect counts."""
    part_window = Window.partitionBy("owner", *_PART_COLUMNS).orderBy(*_SORT_COLUMNS)
    last_character = substring(
        rtrim(coalesce("text", lit("")), lit(_WHITE_SPACE)), -1, 1
    )
    duplicate_window = Window.partitionBy(
        "owner", *_PART_COLUMNS, "role", fingerprint("text")
    ).orderBy("place")
    defect = (
        when(last_character == "", "blank")
        .when(
            (row_number().over(duplicate_window) > 1) | col("is_in_earlier_part"),
            "duplicate",
        )
        .when(~last_character.isin(*".!?"), "truncated")
    )
    initial = _initial(col("role"))
    header = struct("turn", "role")
    step_code = when(isnull("fault"), initial).when(
        col("fault") == "truncated", upper(initial)
    )
    step = step_code.otherwise(DISPOSABLE).alias("step")
    # Spark prunes constant keys from only some operators. Partitioning by one hash column avoids extra shuffles.
    return (
        messages.withColumn("owner", xxhash64(*_PART_COLUMNS))
        .repartition("owner")
        .withColumns(
            {
                "place": row_number().over(part_window),
                "earlier": lag(header).over(part_window),
            }
        )
        .withColumn("fault", defect)
        .groupBy("owner", *_PART_COLUMNS)
        .agg(
            sort_array(collect_list(struct("place", step, *_SORT_COLUMNS))).alias(
                "messages"
            ),
            *[
                count_if(col("fault") == name).alias(name)
                for name in ("blank", "duplicate", "truncated")
            ],
            *[
                F.sum(count).alias(name)
                for name, count in _check_adjacent_messages(
                    col("earlier"), header
                ).items()
            ],
        )
        .withColumn("closing", when(col("part") == col("parts") - 1, CLOSING))
        .withColumn("steps", concat_ws("", "messages.step", "closing"))
    )


def _apply_edits(audit: Column, messages: Column, first_state: Column) -> Column:
    """Return the edited messages, each tagged with its ``edit``. Inserted messages have a null turn."""
    edits = transform(
        split(audit, ""), lambda edit, pos: struct(pos.alias("at"), edit.alias("edit"))
    )

    def build_message(edit: Column, turn: Column, role: Column, text: Column) -> Column:
        return struct(
            *map(
                Column.alias,
                (edit.at, edit.edit, turn, role, text),
                ("at", "edit", *_SORT_COLUMNS),
            )
        )

    edited = zip_with(
        F.filter(edits, lambda edit: edit.edit != "I"),
        messages,
        lambda edit, message: build_message(
            edit, message.turn, message.role, message.text
        ),
    )
    inserted = transform(
        F.filter(edits, lambda edit: edit.edit == "I"),
        lambda edit: build_message(edit, lit(None).cast("bigint"), lit(""), lit("")),
    )

    def assign_roles(remaining: Column) -> Column:
        first = get(remaining, 0)
        user_at_odd_positions = (first_state == AFTER_USER) | (
            (first.edit == "K") & first.role.startswith("s")
        )

        def assign_role(message: Column, pos: Column) -> Column:
            expected_role = when(
                (pos % 2 == 1) == user_at_odd_positions, "user"
            ).otherwise("assistant")
            role = when(message.edit == "K", message.role).otherwise(expected_role)
            return struct(
                *map(
                    Column.alias,
                    (message.turn, role, message.text, message.edit),
                    (*_SORT_COLUMNS, "edit"),
                )
            )

        return transform(remaining, assign_role)

    return evaluate_once(
        sort_array(
            concat(F.filter(edited, lambda message: message.edit != "D"), inserted)
        ),
        assign_roles,
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair each summarized part along the minimum-cost path from its ``first_state`` to its ``last_state``."""
    transitions = build_step_transitions(costs)

    @arrow_udf("struct<cost: bigint, audit: string>")
    def find_edits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1 << 15)
        def solve(steps: str, first_state: int, last_state: int) -> tuple[int, str]:
            cost, trail = find_min_cost_paths(first_state, map(transitions.get, steps))[
                last_state
            ]
            return cost, bytes(trail.symbols()).decode()

        result_type = pa.struct({"cost": pa.int64(), "audit": pa.string()})
        for columns in batches:
            yield pa.array(
                list(map(solve, *(column.to_pylist() for column in columns))),
                result_type,
            )

    with_edits = parts.withColumn(
        "found", find_edits("steps", "first_state", "last_state")
    ).select("*", "found.*")
    return with_edits.withColumn("gaps", col("gaps").try_cast("bigint")).select(
        "key.conv_id",
        "part",
        "parts",
        _apply_edits(col("audit"), col("messages"), col("first_state")).alias(
            "messages"
        ),
        "audit",
        *COUNT_COLUMNS,
    )


def _parse_transitions(members: list[list[dict]]) -> list[list[Transition]]:
    return [[Transition(**fields) for fields in transitions] for transitions in members]


def _resolve_boundary_states(
    spans: DataFrame, span_count: int, fan_in: int
) -> DataFrame:
    """Compute ``first_state`` and ``last_state`` per ``key`` and ``part`` from the transitions in ``moves``."""

    @arrow_udf(_TRANSITIONS_DDL)
    def compose_members(members: pa.Array) -> pa.Array:
        return pa.array(
            [
                compose_transitions(_parse_transitions(group.as_py()))
                for group in members
            ],
            pa.list_(_TRANSITION_TYPE),
        )

    @arrow_udf("array<array<int>>")
    def find_boundary_states(
        members: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        paths = map(
            states_along,
            (_parse_transitions(group.as_py()) for group in members),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(
            [list(pairwise(states)) for states in paths], pa.list_(pa.list_(pa.int32()))
        )

    members = sort_array(collect_list(struct("part", "moves")))["moves"].alias(
        "members"
    )
    groups = settle(
        spans.groupBy("key", floor(col("part") / fan_in).alias("part")).agg(members)
    )
    if span_count <= fan_in:
        with_states = groups.withColumns(
            {"first_state": lit(START), "last_state": lit(END)}
        )
    else:
        parent_states = _resolve_boundary_states(
            groups.withColumn("moves", compose_members("members")),
            -(-span_count // fan_in),
            fan_in,
        )
        with_states = groups.join(parent_states, ["key", "part"])
    states = posexplode(
        find_boundary_states("members", "first_state", "last_state")
    ).alias("member", "states")
    return with_states.select("key", "part", states).select(
        "key",
        (col("part") * fan_in + col("member")).alias("part"),
        col("states")[0].alias("first_state"),
        col("states")[1].alias("last_state"),
    )


def _split_into_parts(messages: DataFrame, part_size: int) -> DataFrame:
    # Salt identical messages first; otherwise the sort would send all copies to a single task.
    message_counts = messages.groupBy(*messages.columns).count()
    salted = message_counts.withColumn(
        "lot", explode(sequence(lit(0), col("count") - 1, lit(part_size)))
    )
    copies = sequence(lit(1), least(col("count") - col("lot"), lit(part_size)))
    numbered = number_rows(
        salted.withColumn("copy", explode(copies)),
        "number",
        0,
        ["key", *_SORT_COLUMNS, "lot"],
    )

    part_count = ceil(F.count("*") / part_size).alias("parts")
    offsets = numbered.groupBy("key").agg(F.min("number").alias("first"), part_count)
    with_parts = skew_join(numbered, offsets, ["key"]).withColumns(
        {
            "part": floor((col("number") - col("first")) / part_size),
            "content": struct("key", "role", fingerprint("text")),
        }
    )
    first_parts = with_parts.groupBy("content").agg(F.min("part").alias("first_part"))
    is_in_earlier_part = (col("first_part") < col("part")).alias("is_in_earlier_part")
    return skew_join(with_parts, first_parts, ["content"]).select(
        *_PART_COLUMNS, *_SORT_COLUMNS, is_in_earlier_part
    )


def _summarize_long_conversations(
    messages: DataFrame, max_length: int, costs: EditCosts, part_size: int
) -> DataFrame:
    """Split long conversations into summarized parts, adding boundary states and cross-boundary defects."""
    transitions = build_step_transitions(costs)

    @arrow_udf(_TRANSITIONS_DDL)
    def compose_steps(part_steps: pa.Array) -> pa.Array:
        return pa.array(
            [
                compose_transitions([transitions[step] for step in steps])
                for steps in part_steps.to_pylist()
            ],
            pa.list_(_TRANSITION_TYPE),
        )

    parts = settle(_summarize_parts(_split_into_parts(messages, part_size)))
    states = _resolve_boundary_states(
        parts.withColumn("moves", compose_steps("steps")),
        -(-max_length // part_size),
        part_size,
    )
    last_header = struct(
        *[element_at(f"messages.{name}", -1).alias(name) for name in ("turn", "role")]
    )
    previous_headers = parts.select(
        "key", (col("part") + 1).alias("part"), last_header.alias("earlier")
    )
    boundary_defects = _check_adjacent_messages(col("earlier"), col("messages")[0])
    boundaries = repartition_for_fanout(states, "key", "part").join(
        previous_headers, ["key", "part"], "left"
    )
    with_boundaries = parts.join(boundaries, ["key", "part"])
    return with_boundaries.withColumns(
        {name: col(name) + count for name, count in boundary_defects.items()}
    )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), part_size: int = 512
) -> DataFrame:
    """Repair conversations given as (conv_id, turn, role, text) rows. Other columns are dropped.

    Each conversation is split into ``parts`` parts of at most ``part_size`` messages. Returns one row per
    zero-based ``part`` with the repaired ``messages`` (turn, role, text, edit), the minimum-cost edit sequence
    in ``audit``, its ``cost``, and counts of the defects found before the repair:

    * ``blank``: the text is null or only whitespace. ``duplicate``: the role and text repeat an earlier message.
      ``truncated``: the text does not end in ``.``, ``!`` or ``?``. Only the first match counts for a message.
    * ``illegal``: adjacent messages whose role initials are not su, ua or au. A null role has no initial.
    * ``gaps``: turn numbers missing between existing turns; null if the count overflows a bigint.

    Messages are ordered by turn, role and text, nulls first, and repeated rows count as duplicates. Cost ties
    are broken by taking the first audit in ASCII order. Rows with a null ID form a single conversation, and
    empty input produces empty output.
    """
    if part_size < 2:
        raise ValueError("a part must hold at least two messages")
    # Wrap conv_id in a struct to make the join key null-safe.
    typed_columns = [
        col(name).cast(dtype)
        for name, dtype in zip(_SORT_COLUMNS, ("bigint", "string", "string"))
    ]
    rows = messages.select(struct("conv_id").alias("key"), *typed_columns)
    long_conversations = settle(
        rows.groupBy("key").count().where(col("count") > part_size)
    )
    max_length = long_conversations.agg(F.max("count")).first()[0]

    def repair_unsplit(short_rows: DataFrame) -> DataFrame:
        single_part = {"part": lit(0).cast("bigint"), "parts": lit(1).cast("bigint")}
        summaries = _summarize_parts(
            short_rows.withColumns({**single_part, "is_in_earlier_part": lit(False)})
        )
        return _repair_parts(
            summaries.withColumns({"first_state": lit(START), "last_state": lit(END)}),
            costs,
        )

    if max_length is None:
        return repair_unsplit(rows)
    short_rows, long_rows = (
        skew_join(rows, long_conversations.select("key"), ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return repair_unsplit(short_rows).unionByName(
        _repair_parts(
            _summarize_long_conversations(long_rows, max_length, costs, part_size),
            costs,
        )
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation: counts, full audit and digest.

    ``repaired_sha256`` hashes the repaired messages, formatted as ``role:text`` and joined by newlines. Hashing
    is sequential, so the parts of a long conversation are streamed through a single task in small batches.
    """
    lines = transform(
        "messages", lambda message: concat(message.role, lit(":"), message.text)
    )
    serialized = parts.withColumn("written", array_join(lines, "\n"))
    digest = sha2("written", 256).alias("repaired_sha256")
    reports = serialized.where(col("parts") == 1).select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = reports.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(len(batch))
            for row in batch.slice(offset, 1).to_pylist()
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            totals, audits, sha256, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conv_parts:
                totals = {
                    name: total + (2**63 if part[name] is None else part[name])
                    for name, total in totals.items()
                }
                audits.append(part["audit"])
                if part["written"]:
                    sha256.update((separator + part["written"]).encode())
                    separator = "\n"
            counts = [total if total < 2**63 else None for total in totals.values()]
            values = conv_id, *counts, "".join(audits), sha256.hexdigest()
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    multipart = (
        serialized.where(col("parts") > 1).drop("messages").repartition("conv_id")
    )
    return reports.unionByName(
        multipart.sortWithinPartitions("conv_id", "part").mapInArrow(
            aggregate_parts, schema
        )
    )

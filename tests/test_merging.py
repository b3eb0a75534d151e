"""Tests for how a sync merges individual entries, checked against hand-written expected rows."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, frame, table
from vigilist.plans.sync.candidates import main_candidates, ownership_candidates
from vigilist.plans.sync.details import build_entity_profiles, build_ownership_details
from vigilist.plans.sync.merging import (
    RunStamp,
    build_list_update,
    merge_main,
    merge_ownership,
    preview_changes,
)
from vigilist.sources.watchlists import MAIN, OWNERSHIP

UTC_TIME = datetime(2026, 7, 1)
LOCAL_TIME = datetime(2026, 7, 1, 8)
LONG_AGO = datetime(2020, 1, 1)
STAMP = RunStamp(UTC_TIME, "Asia/Taipei", "robot")
CANDIDATE_SCHEMA = "entity_id bigint, name string, version string"


def make_entry(entry_id, entity_ref, watchlist=MAIN, **overrides):
    """Build an active entry named 'Acme' with every other column populated."""
    placeholders = {
        column: "old" if dtype == "string" else LONG_AGO
        for column, dtype in watchlist.entry_schema.items()
    }
    defaults = {
        "name": "Acme",
        "group_id": watchlist.feed_group,
        "version": "2",
        "del_flag": "N",
    }
    return {
        **placeholders,
        **defaults,
        "entry_id": entry_id,
        "entity_ref": entity_ref,
        **overrides,
    }


def entries(spark, rows, watchlist=MAIN):
    return table(spark, "list_entries", rows).select(*watchlist.entry_schema)


def by_id(df, schema):
    return {row.entry_id: row.asDict() for row in df.select(*schema).collect()}


def non_null_columns(row):
    return {column: value for column, value in row.items() if value is not None}


def test_merge_action_depends_on_delete_flag_and_version(spark):
    cases = {
        ("Y", "2", "2"): "reactivate",
        ("y ", None, "2"): "reactivate",
        ("N", "1", "2"): "update",
        ("N", "3", "2"): "update",
        ("P", "1", "2"): "update",
        (None, "1", "2"): "update",
        ("N", "2 ", "2"): None,
        ("N", None, "2"): None,
        ("n ", "2", None): "soft_delete",
        ("Y", "2", None): None,
        ("P", "2", None): None,
        (None, "2", None): None,
    }
    target_rows = [
        make_entry(n, str(n), del_flag=flag, version=version)
        for n, (flag, version, _) in enumerate(cases)
    ]
    source_rows = [
        (n, "ACME ", version) for n, (_, _, version) in enumerate(cases) if version
    ]
    changes_df = preview_changes(
        frame(spark, CANDIDATE_SCHEMA, source_rows), entries(spark, target_rows), 1
    )
    assert_same_rows(
        changes_df.select("entry_id", "action"),
        [case for case in enumerate(cases.values()) if case[1]],
    )


def test_merge_matches_only_canonical_keys_in_target_group(spark):
    target_rows = [
        make_entry(1, "007"),
        make_entry(2, "7", name=None),
        make_entry(3, "7", group_id=2),
        make_entry(4, "7", group_id=None),
    ]
    target_rows += [make_entry(5, "8", del_flag="Y"), make_entry(6, "8 ", version="1")]
    changes_df = preview_changes(
        frame(spark, CANDIDATE_SCHEMA, [(7, "Acme", "2"), (8, "Acme", "2")]),
        entries(spark, target_rows),
        1,
    )
    expected = [(1, "03"), (2, "03"), (None, "01"), (5, "01"), (6, "02")]
    assert_same_rows(changes_df.select("entry_id", "action_code"), expected)


def test_merge_actions_write_expected_main_list_and_audit_log_rows(spark):
    before = {
        1: make_entry(1, "1", version="1"),
        2: make_entry(2, "2"),
        3: make_entry(3, "3"),
        50: make_entry(50, "1", group_id=None),
    }
    source_rows = [
        (1, "ACME", "2", "1 Main St", None),
        (3, "Acme", "2", "moved", "Oslo"),
        (4, "New", "2", None, "Lyon"),
    ]
    details_df = frame(
        spark, f"{CANDIDATE_SCHEMA}, address string, city string", source_rows
    )
    target_df = entries(spark, list(before.values()))
    update = build_list_update(
        merge_main(details_df, target_df, [1], STAMP), target_df, [1], STAMP
    )
    after = by_id(update.entries, MAIN.entry_schema)
    log = by_id(update.log, MAIN.log_schema)

    deletion_fields = {"deleted_by": "robot", "del_approved_by": "robot"}
    deletion_fields |= {"deleted_at": LOCAL_TIME, "del_approved_at": LOCAL_TIME}
    nulled_fields = dict.fromkeys(
        [
            *deletion_fields,
            "deleted_at_utc",
            "country",
            "id_type",
            "id_number",
            "dob",
            "gender",
        ]
    )
    updated_fields = {
        "version": "2",
        "entry_flag": "D",
        "updated_at_utc": UTC_TIME,
        "address": "1 Main St",
        "state": "",
    }
    assert after[1] == {**before[1], **nulled_fields, **updated_fields}
    assert after[2] == {
        **before[2],
        **deletion_fields,
        "del_flag": "Y",
        "deleted_at_utc": UTC_TIME,
    }
    assert (after[3], after[50]) == (before[3], before[50])
    assert non_null_columns(after[51]) == {
        **{
            "entry_id": 51,
            "name": "New",
            "entity_ref": "4",
            "group_id": 1,
            "version": "2",
            "state": "Lyon",
        },
        **{
            "del_flag": "N",
            "entry_flag": "D",
            "created_by": "robot",
            "approved_by": "robot",
            **deletion_fields,
        },
        **dict.fromkeys(["created_at", "approved_at", "updated_at_utc"], LOCAL_TIME),
        **dict.fromkeys(["created_at_utc", "approved_at_utc"], UTC_TIME),
    }

    assert set(log) == {1, 2, 51}
    for row_image, action_code in [
        (before[1], "02"),
        (before[2], "03"),
        (after[51], "01"),
    ]:
        expected = {**row_image, "action_code": action_code, "action_at": UTC_TIME}
        assert log[row_image["entry_id"]] == {
            column: expected[column] for column in MAIN.log_schema
        }


entries_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "entity_ref": st.sampled_from(["1", "2", "3", "03", None]),
            "group_id": st.sampled_from([1, 1, 2, 3, None]),
            "version": st.sampled_from(["1", "2", None]),
            "del_flag": st.sampled_from(["N", "Y", "P", None]),
        }
    ),
    min_size=8,
    max_size=20,
)
snapshots_strategy = st.dictionaries(
    st.integers(1, 5), st.sampled_from(["1", "2"]), min_size=2
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=entries_strategy, versions=snapshots_strategy)
def test_merge_preserves_ids_and_other_groups_and_is_idempotent(spark, rows, versions):
    snapshot_df = frame(
        spark,
        CANDIDATE_SCHEMA,
        [(entity_id, "ACME", version) for entity_id, version in versions.items()],
    )
    target_df = entries(
        spark, [make_entry(entry_id, **row) for entry_id, row in enumerate(rows, 1)]
    )
    update = build_list_update(
        merge_main(snapshot_df, target_df, [1, 2], STAMP), target_df, [1, 2], STAMP
    )
    before = by_id(target_df, MAIN.entry_schema)
    after = by_id(update.entries, MAIN.entry_schema)

    changed_ids = [
        entry_id for entry_id in after if after[entry_id] != before.get(entry_id)
    ]
    assert sorted(after) == list(range(1, update.entries.count() + 1))
    assert_same_rows(
        update.log.select("entry_id"), [(entry_id,) for entry_id in changed_ids]
    )
    assert {after[entry_id]["group_id"] for entry_id in changed_ids} <= {1, 2}
    assert merge_main(snapshot_df, update.entries, [1, 2], STAMP).change_log().isEmpty()


@pytest.mark.parametrize(
    ("offered", "complaint"),
    [
        ([(1, "Acme", "1"), (1, "ACME ", "2")], "occurs twice"),
        ([(1, None, "1")], "name is missing or too long"),
        ([(1, "x" * 351, "1")], "name is missing or too long"),
    ],
)
def test_merge_rejects_invalid_snapshot(spark, offered, complaint):
    with pytest.raises(PySparkException, match=complaint):
        merge_main(
            frame(spark, CANDIDATE_SCHEMA, offered),
            entries(spark, [make_entry(1, "1")]),
            [1],
            STAMP,
        )


def test_ownership_merge_reuses_active_ids_and_leaves_id_gaps_for_reactivations(spark):
    target_rows = [
        make_entry(10, "1", OWNERSHIP, del_flag="Y"),
        make_entry(11, "007", OWNERSHIP),
        make_entry(50, "9", OWNERSHIP, group_id=5),
    ]
    target_df = entries(spark, target_rows, OWNERSHIP)
    candidates_df = frame(
        spark, CANDIDATE_SCHEMA, [(entity_id, "Acme", "2") for entity_id in (1, 2, 7)]
    )
    references_df = frame(
        spark, "entity_id bigint, list_ref string", [(1, "b"), (1, "a"), (2, "x" * 400)]
    )

    details_df = build_ownership_details(candidates_df, references_df, target_df, 27)
    merged_df = merge_ownership(details_df, target_df, 27, STAMP).next_state()
    assert_same_rows(
        merged_df.select(
            "entry_id", "entity_ref", "del_flag", "address", "id_number", "source"
        ),
        [
            (10, "1", "N", "a;b", None, "old"),
            (52, "2", "N", "See the source feed", "", "Sanctions Control Ownership"),
            (11, "007", "Y", "old", "old", "old"),
            (11, "7", "N", None, "", "Sanctions Control Ownership"),
        ],
    )


def test_ownership_merge_keeps_titles_exceeding_limit_only_by_trailing_spaces(spark):
    titles = "x" * 399 + "   "
    target_df = entries(spark, [], OWNERSHIP)
    references_df = frame(spark, "entity_id bigint, list_ref string", [(1, titles)])
    details_df = build_ownership_details(
        frame(spark, CANDIDATE_SCHEMA, [(1, "Acme", "2")]), references_df, target_df, 27
    )
    assert_same_rows(
        merge_ownership(details_df, target_df, 27, STAMP)
        .next_state()
        .select("address"),
        [(titles,)],
    )


def test_main_candidates_use_name_and_version_from_eligible_rows_only(spark):
    rows = [("Acme", "3", 1, 2), ("ACME", "1", 3, 4), ("Acme ", "2", 1, 6)]
    rows += [
        ("ACME ", "9", 2, 6),
        ("Acme", "8", 1, 1),
        ("Acme", "7", None, 6),
        ("Acme", "999999999", 1, 6),
    ]
    names_df = frame(
        spark,
        f"{CANDIDATE_SCHEMA}, name_bits int, strength_bits int",
        [(1, *row) for row in rows],
    )
    assert_same_rows(main_candidates(names_df, 6), [(1, "ACME", "3")])


def test_ownership_candidates(spark):
    statuses = [
        (1, "Active"),
        (2, None),
        (3, "inactive "),
        (4, "Active"),
        (5, "Active"),
    ]
    categories = [
        (1, "owned ", 0),
        (1, "Owned", 0),
        (2, "Owned", 0),
        (3, "Owned", 0),
        (4, "Owned", 1),
        (5, "Other", 0),
    ]
    names = [(entity_id, "Plain", "1", 0) for entity_id in range(1, 6)]
    names += [
        (1, "Script", "1", 1),
        (1, "Disputed", "1", 2),
        (1, "Twice", "2", 1),
        (1, "Twice", "1", 3),
    ]
    tables = {
        "feed_entities": frame(spark, "entity_id bigint, status string", statuses),
        "feed_categories": frame(
            spark, "entity_id bigint, category string, deleted int", categories
        ),
        "feed_names": frame(spark, f"{CANDIDATE_SCHEMA}, alt_id bigint", names),
        "feed_aliases": frame(
            spark,
            "entity_id bigint, alt_id bigint, subtype string",
            [(1, 1, "osn"), (1, 2, "OSN"), (1, 2, None)],
        ),
    }
    expected = [(1, "Plain", "1"), (1, "Disputed", "1"), (1, "Twice", "1")]
    assert_same_rows(ownership_candidates(tables, ["Owned"]), expected)


def test_entity_profile_uses_all_fields_from_first_active_row_per_table(spark):
    active_row = {"entity_id": 1, "deleted": 0}
    rows_by_table = {
        "feed_addresses": [
            {**active_row, "row_id": 1, "address": "gone", "deleted": None},
            {**active_row, "row_id": 2, "address": "x" * 401, "country": "c" * 101},
            {**active_row, "row_id": 3, "address": "later", "city": "Oslo"},
        ],
        "feed_identifiers": [
            {**active_row, "row_id": 1, "id_type": " ", "id_number": "7" * 45}
        ],
        "feed_dates": [
            {**active_row, "row_id": 1, "date_type": "Listed On", "year_part": "2020"},
            {
                **active_row,
                "row_id": 2,
                "date_type": "date of birth",
                "year_part": "1970",
            },
        ],
        "feed_entities": [
            {**active_row, "gender": "Male"},
            {**active_row, "gender": "Female"},
        ],
    }
    profiles_df = build_entity_profiles(
        {name: table(spark, name, rows) for name, rows in rows_by_table.items()}, "04"
    )
    assert_same_rows(
        profiles_df, [(1, None, None, "c" * 100, None, "7" * 44, "1970", "F")]
    )

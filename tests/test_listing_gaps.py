"""Tests for finding payments made while an entry was temporarily delisted. All payments are synthetic."""

from datetime import datetime

from tests.support import assert_matches_sql, assert_same_rows, write_tables
from vigilist.catalog import expected_sql
from vigilist.plans.screening.queries import listing_gap_payments


def june(day: int) -> datetime:
    return datetime(2026, 6, day, 15)


def make_message(message_id: int, day: int, *transfers: tuple[str, str]) -> dict:
    template = (
        "<CdtTrfTxInf><Dbtr><Nm>{}</Nm></Dbtr><Cdtr><Nm>{}</Nm></Cdtr></CdtTrfTxInf>"
    )
    payload = f"<Document>{''.join(template.format(*parties) for parties in transfers)}</Document>"
    return {
        "message_id": message_id,
        "client_ref": f"Ref{message_id}",
        "created_at": june(day),
        "payload": payload,
    }


def test_gap_covers_payments_from_deletion_inclusive_to_reactivation_exclusive(
    spark, tmp_path
):
    changes = [
        (1, 2, "03"),
        (1, 2, "03"),
        (1, 5, "01"),
        (1, 6, "03"),
        (1, 7, "02"),
        (1, 8, "01"),
        (1, 20, "03"),
    ]
    changes += [(1, 21, "01"), (2, 3, "03"), (None, 1, "03"), (None, 9, "01")]
    data_dir = write_tables(
        tmp_path,
        main_log_archive=[
            {
                "entry_id": entry_id,
                "name": "Acme ",
                "action_at": june(day),
                "action_code": action_code,
            }
            for entry_id, day, action_code in changes
        ],
        messages=[
            make_message(
                1, 2, ("ACME", "acme"), ("Other", "Acme"), ("Other", "Acme Ltd")
            ),
            *(
                make_message(message_id, day, ("Acme", "Other"))
                for message_id, day in ((2, 3), (3, 4), (4, 5), (5, 6), (6, 1))
            ),
        ],
        screening_hits=[
            *[{"txn_ref": "REF1 ", "detected_name": "acme"}] * 2,
            {"origin_id": 2, "detected_name": "ACME"},
            {"origin_id": 3, "detected_name": "Other"},
        ],
    )
    result_df = listing_gap_payments(spark, data_dir)
    gap = (1, "Acme ", june(2), june(5))
    expected = [
        (*gap, 1, june(2), 2, True),
        (*gap, 2, june(3), 1, True),
        (*gap, 3, june(4), 1, False),
    ]
    assert_same_rows(
        result_df, [*expected, (1, "Acme ", june(20), june(21), None, None, None, None)]
    )
    assert_matches_sql(result_df, expected_sql("listing_gap_payments"), data_dir)

"""Generate small tables from pools of edge-case values to produce key collisions and combinations of edge cases.

All names, numbers and payloads are synthetic, and many are intentionally malformed.
"""

import random
from datetime import datetime, timedelta

from vigilist.plans.sync.candidates import OWNERSHIP_CATEGORIES
from vigilist.sources.schemas import SCHEMAS

ENTITY_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 7, 7, 7, 8, 9, 10, 11, 2**40, 2**63 - 1]
NAMES = [
    "Acme",
    "ACME",
    "acme ",
    " acme",
    "acme\t",
    "acme ",
    "Acmé",
    "Acne",
    "Amce",
    "Acme & Sons",
    "a",
    "ab",
    "b",
    "",
    "  ",
    "Иван Петров",
    "ИВАН ПЕТРОВ ",
    "Иван Петрова",
    "𠀁𠀅𠀇",
    "𠀁𠀅",
    "ＡＢ",
    "O'Neil <Ltd>",
    "Northern Grain Trading Company",
    "Northern Grain Trading Companyy",
    "northern grain trading company ltd",
    "x" * 350,
    "x" * 349 + "y",
    "x" * 351,
    None,
]
MISSPELLED_NAMES = [
    "Acmee",
    "cme",
    "Иван Петро",
    "𠀁𠀇",
    "c",
    "Northern Grain Trading Compamy",
    "x" * 349,
]
VERSIONS = ["20260101", "20260430", "20260501", "20260531", "20260630", "20260701"]
VERSIONS += ["2026", "2026 ", "", "2026-01-01", None]
REFERENCES = ["pacs.008-NOTPROVIDED"] * 6 + [f"pacs.008-{n}" for n in range(25)]
REFERENCES += [
    "PACS.008-1 ",
    " pacs.008-1",
    "pacsX008-2",
    "pacs.008-",
    "",
    " ",
    None,
    None,
]
# The fixed timestamps that jobs compare against, a daylight-saving gap, and a pre-epoch timestamp.
BASE_TIMESTAMPS = [datetime(2026, 6, day) for day in (1, 15, 15, 20, 20, 24, 30)]
BASE_TIMESTAMPS += [
    datetime(2026, 7, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(1969, 12, 31, 23, 30),
]
OFFSETS = [
    timedelta(minutes=m, microseconds=us)
    for m in (0, 0, 30, 60)
    for us in (-1, 0, 0, 1)
]
DELETED_FLAGS = [0, 0, 0, 0, 1, None]

VALUE_POOLS = {
    "alt_id": [0, 1, 2, None],
    "name": NAMES,
    "detected_name": NAMES + ["Nobody"],
    "version": VERSIONS,
    "name_bits": [1, 3, 3, 5, 13, 2, -1, None],
    "strength_bits": [1, 2, 2, 4, 4, 6, 8, 0, 16, None],
    "gender": ["Male", "male ", "FEMALE", "Unknown", "M", "", None],
    "status": ["Active", "Active", "Suspended", "inactive ", "Inactive", "", None],
    "deleted": DELETED_FLAGS,
    "subtype": ["OSN", "osn ", "AKA", "", None],
    "address": [
        *(f"{n} Main St" for n in range(12)),
        "1 MAIN ST ",
        "Unknown",
        "9" * 400,
        "9" * 401,
        "",
        " ",
        None,
    ],
    "city": ["Lyon", "LYON ", "Oslo", "", "𠀁" * 100, "𠀁" * 101, None],
    "country": ["XA", "xa", "XB", "c" * 101, "", None],
    "id_type": ["Passport", "04", "", "  ", "\t", None],
    "id_number": [
        *(f"P-{n}" for n in range(30)),
        "p-1 ",
        "N/A",
        "7" * 44,
        "7" * 45,
        "",
        None,
    ],
    "date_type": ["Date of Birth", "date of birth ", "Listed On", None],
    "year_part": [
        "1970",
        "1970",
        " 2000 ",
        "1900",
        "1582",
        "1000",
        "0999",
        "70",
        "c. 1970",
        "1970-1973",
        "",
        None,
    ],
    "month_part": [
        "Jan",
        "FEBRUARY",
        " feb ",
        "2",
        "02",
        "10",
        "May",
        "Sept",
        "13",
        "0",
        "002",
        "1\n",
        "",
        None,
    ],
    "day_part": ["5", "05", " 10 ", "29", "30", "0", "32", "+5", "", None],
    "category": [
        *OWNERSHIP_CATEGORIES,
        "eu related - control ",
        "OFAC Related - Control",
        "EU Related-Control",
        "Wanted",
        None,
    ],
    "list_ref": [
        "List A",
        "list a ",
        "B & <C>",
        "x;y",
        "",
        " ",
        "z" * 392,
        "z" * 392 + " ",
        "w" * 400,
        "𠀁",
        "Ａ",
        None,
    ],
    "entity_ref": [
        *map(str, ENTITY_IDS * 2),
        "007",
        " 7",
        "7 ",
        "+7",
        "7.0",
        "-0",
        "9" * 20,
        "see file",
        "",
        " ",
        None,
    ],
    "group_id": [1, 1, 1, 1, 27, 27, 27, 2, 99, None],
    "del_flag": ["N", "N", "N", "n ", "Y", "Y", "y", "P", "", None],
    "entry_flag": ["D", "D", "M", "m ", None],
    "client_ref": REFERENCES + [f"other-{n}" for n in range(20)],
    "txn_ref": REFERENCES[5:] + ["nowhere"] + [None] * 20,
    "channel": ["online", "Online ", "branch", "", None],
    "hit_result": ["False"] * 6 + ["false ", "True", "TRUE", "maybe", None],
    "action_code": ["01", "01", "02", "03", "01 ", None],
    "rule_id": [1, 1, 2, 3, None],
    "rule_name": ["Exact", "exact", "Fuzzy", None],
    "manual_action": ["Not Match", "not match ", "Match", "", " ", None],
}


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)
        if rng.random() < 0.9
        else None
    )


def _random_transfer_xml(rng: random.Random) -> str:
    def random_party_xml(tag: str) -> str:
        name = rng.choice(
            [*NAMES, *(f"Customer {n}" for n in range(40)), *MISSPELLED_NAMES, "&lt;"]
        )
        escaped = (
            (name or "")
            .replace("&", "&amp;")
            .replace("<", "&lt;")
            .replace(">", "&gt;")
            .replace("'", "&apos;")
        )
        return "" if name is None else f"<{tag}><Nm>{escaped}</Nm></{tag}>"

    attributes = rng.choice([' Ccy="USD"', ' Ccy="USD"', ' Ccy=""', ""])
    amount = rng.choice(
        [
            "12.50",
            "7",
            "0.5",
            "9" * 16 + ".99",
            "9" * 17,
            "1,50",
            "1.234",
            "1.",
            "-1",
            " 1",
            "1\n",
            "",
        ]
    )
    amount_xml = rng.choice(
        [f"<IntrBkSttlmAmt{attributes}>{amount}</IntrBkSttlmAmt>"] * 5 + [""]
    )
    extra_xml = rng.choice(
        [
            "",
            "",
            "\n",
            random_party_xml("Dbtr"),
            '<IntrBkSttlmAmt Ccy="EUR">1</IntrBkSttlmAmt>',
            "<CdtTrfTxInf>",
        ]
    )
    return f"<CdtTrfTxInf>{amount_xml}{random_party_xml('Dbtr')}{random_party_xml('Cdtr')}{extra_xml}</CdtTrfTxInf>"


def _random_payload(rng: random.Random) -> str | None:
    note = rng.choice(
        [
            "",
            "",
            "False Hit",
            "false hit, FALSE HIT, not matched",
            "false-hit",
            "</CdtTrfTxInf>",
        ]
    )
    transfers = "".join(
        _random_transfer_xml(rng) for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    )
    payload = f"<Document>{transfers}<SplmtryData>{note}</SplmtryData></Document>"
    return rng.choice(
        [payload] * 8
        + [payload[: rng.randrange(len(payload))], payload.lower(), "", None]
    )


def _value(rng: random.Random, column: str, data_type: str):
    if data_type == "timestamp_ntz":
        return _random_timestamp(rng)
    if column == "entity_id":
        return rng.choice([*ENTITY_IDS, None])
    return rng.choice(VALUE_POOLS.get(column, ["old", "", None]))


def _generate_rows(
    rng: random.Random, table_name: str, count: int, **overrides
) -> list[dict]:
    """Generate random rows. ``overrides`` maps a column to a function that takes the row number and returns a value."""
    columns = SCHEMAS[table_name].items()
    return [
        {
            column: (
                overrides[column](n)
                if column in overrides
                else _value(rng, column, dtype)
            )
            for column, dtype in columns
        }
        for n in rng.sample(range(count), count)
    ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    payloads = [_random_payload(rng) for _ in range(70)]
    hits = _generate_rows(
        rng,
        "screening_hits",
        150,
        origin_id=lambda n: rng.choice([None, rng.randrange(-40, 260)]),
    )
    settings = [
        ("feed", "strength_mask", " 6"),
        ("FEED", "strength_mask", "1"),
        ("id_method", "09", "Y"),
        ("ID_METHOD ", "047", "y "),
        ("id_method", "01", "N"),
        ("table_inventory", "AML_Hit_Log", None),
        ("Table_Inventory ", "Whitelist", None),
        ("table_inventory", "ledger", None),
        ("other", "screening", None),
    ]
    return {
        "feed_names": _generate_rows(rng, "feed_names", 700),
        "feed_entities": _generate_rows(
            rng, "feed_entities", 22, entity_id=lambda n: rng.choice(ENTITY_IDS)
        ),
        "feed_aliases": _generate_rows(rng, "feed_aliases", 50),
        "feed_addresses": _generate_rows(
            rng, "feed_addresses", 40, row_id=lambda n: n - 5
        ),
        "feed_identifiers": _generate_rows(
            rng, "feed_identifiers", 30, row_id=lambda n: n
        ),
        "feed_dates": _generate_rows(rng, "feed_dates", 300, row_id=lambda n: n),
        "feed_categories": _generate_rows(rng, "feed_categories", 40),
        "feed_references": _generate_rows(rng, "feed_references", 45),
        "list_entries": _generate_rows(
            rng,
            "list_entries",
            600,
            list_name=lambda n: ("main", "main", "ownership", "ownership", "Main")[
                n % 5
            ],
            entry_id=lambda n: (n // 5 * 2 + n % 5 % 2 - 20)
            * (1 if n < 300 else 2**37),
        ),
        "messages": _generate_rows(
            rng,
            "messages",
            240,
            message_id=lambda n: n - 20,
            payload=lambda n: rng.choice(payloads),
        ),
        "screening_hits": hits + rng.sample(hits, 20),
        "sync_settings": [dict(zip(SCHEMAS["sync_settings"], row)) for row in settings],
        "main_log_archive": _generate_rows(
            rng,
            "main_log_archive",
            400,
            entry_id=lambda n: rng.choice([None, *range(-24, 0)]),
        ),
    }

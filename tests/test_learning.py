"""Tests for the ML jobs on held-out data and synthetic ground truth. All synthetic names are fictional."""

import random
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, frame, sample_dir, table
from vigilist.plans.learning import (
    duplicates,
    hit_scores,
    hit_themes,
    queries,
    transliteration,
)

CUTOFF = datetime(2026, 6, 15)
SCORED_COLUMNS = ("txn_ref", "origin_id", "rule_id", "detected_name", "screened_at")


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def make_payment(message_id: int, debtor: str, amount: int = 5, **columns) -> dict:
    transfer = f'<IntrBkSttlmAmt Ccy="EUR">{amount}</IntrBkSttlmAmt><Dbtr><Nm>{debtor}</Nm></Dbtr>'
    return {
        "message_id": message_id,
        "payload": f"<CdtTrfTxInf>{transfer}</CdtTrfTxInf>",
        **columns,
    }


def random_name(rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(2)
    )


def roc_auc(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_scores_outperform_per_rule_baseline_on_held_out_hits(spark, tmp_path):
    scored_rows = queries.false_hit_scores(
        spark, sample_dir("sf0.01"), model_dir=str(tmp_path / "model")
    ).collect()
    assert (tmp_path / "model" / "metadata").exists()

    train_labels_by_rule = defaultdict(list)
    held_out = []
    for hit in read_sample_rows("screening_hits"):
        is_false = {"false": True, "true": False}.get(
            (hit["hit_result"] or "").rstrip(" ").lower()
        )
        if hit["screened_at"] and hit["screened_at"] >= CUTOFF:
            held_out.append((tuple(hit[column] for column in SCORED_COLUMNS), is_false))
        elif hit["screened_at"] and is_false is not None:
            train_labels_by_rule[hit["rule_id"]].append(is_false)

    scores = {row[:-1]: row.false_probability for row in scored_rows}
    assert_same_rows(scored_rows, [(*hit, scores[hit]) for hit, _ in held_out])
    assert all(0 <= score <= 1 for score in scores.values())

    labeled_hits, labels = map(
        list, zip(*[example for example in held_out if example[1] is not None])
    )
    baseline_scores = [
        pd.Series(train_labels_by_rule[hit[2]] or [0.5]).mean() for hit in labeled_hits
    ]
    assert roc_auc([scores[hit] for hit in labeled_hits], labels) > roc_auc(
        baseline_scores, labels
    )


def test_scores_have_no_leakage_from_held_out_labels_or_payload_notes(spark, tmp_path):
    def score_hits(messages, hits, model_name):
        tables = table(spark, "messages", messages), table(
            spark, "screening_hits", hits
        )
        rows = hit_scores.false_hit_scores(
            *tables, CUTOFF, str(tmp_path / model_name)
        ).collect()
        return {row[:-1]: row.false_probability for row in rows}

    messages = read_sample_rows("messages", "sf0.001")
    hits = read_sample_rows("screening_hits", "sf0.001")
    annotated_messages = [
        {**row, "payload": row["payload"] and row["payload"] + "<SplmtryData>false hit"}
        for row in messages
    ]
    true_hit_values = {"hit_result": "True", "manual_action": "Match"}
    relabeled_hits = [
        {**hit, **true_hit_values} if (hit["screened_at"] or CUTOFF) >= CUTOFF else hit
        for hit in hits
    ]
    assert score_hits(annotated_messages, relabeled_hits, "changed") == pytest.approx(
        score_hits(messages, hits, "plain"), abs=1e-5
    )


def test_false_hit_themes_recover_synthetic_clusters(spark):
    rng, messages, hits = random.Random(1), [], []
    cluster_specs = [
        (60, 1, "Bank", "Harbour Bank", "online", 5),
        (40, 2, "Ann Lee", "Ann Lee", "branch", 50_000),
    ]
    for size, rule_id, name, debtor, channel, amount in cluster_specs:
        for _ in range(size):
            noisy_channel = (
                channel if rng.random() < 0.8 else rng.choice(["api", "mobile"])
            )
            messages.append(
                make_payment(len(messages), debtor, amount, channel=noisy_channel)
            )
            hits.append(
                {
                    "origin_id": len(hits),
                    "rule_id": rule_id,
                    "detected_name": name,
                    "hit_result": "False",
                }
            )
    hits += [{**hits[-1], "hit_result": "True"}] * 120 + [{"rule_id": 3}] * 500

    themes_df = hit_themes.false_hit_themes(
        table(spark, "messages", messages), table(spark, "screening_hits", hits), 2
    )
    columns = (
        "false_hits",
        "false_rate",
        "rule",
        "rule_share",
        "name_match",
        "name_shape",
        "channel",
    )
    assert list(map(tuple, themes_df.select(*columns).collect())) == [
        (60, 1.0, "1", 1.0, "shared word", "one word", "online"),
        (40, 0.25, "2", 1.0, "same name", "two words", "branch"),
    ]


@pytest.mark.parametrize("kinds", [1, 3])
def test_false_hit_themes_handle_fewer_distinct_hits_than_clusters(spark, kinds):
    hits_df = table(
        spark,
        "screening_hits",
        [{"rule_id": rule_id, "hit_result": "False"} for rule_id in range(kinds)],
    )
    themes_df = hit_themes.false_hit_themes(table(spark, "messages", []), hits_df, 12)
    assert_same_rows(
        themes_df.select("rule", "false_hits"),
        [(str(rule_id), 1) for rule_id in range(kinds)],
    )


@pytest.fixture(scope="module")
def planted_feed(spark):
    """Return a feed skewed to one name, and its duplicate and namesake (copy, original) ID pairs by variant."""
    rng = random.Random(2)
    rows_by_table = defaultdict(list)
    pairs_by_variant = defaultdict(set)

    def random_birth_date():
        return rng.randint(1930, 2000), rng.randint(1, 12), rng.randint(1, 28)

    def add_entity(entity_id, name, birth_dates, id_number, address):
        active_row = {"entity_id": entity_id, "deleted": 0}
        rows_by_table["feed_entities"].append(active_row)
        rows_by_table["feed_names"].append(
            {"entity_id": entity_id, "name": name, "name_bits": 3}
        )
        for birth_date in birth_dates:
            date_parts = dict(
                zip(("year_part", "month_part", "day_part"), map(str, birth_date))
            )
            rows_by_table["feed_dates"].append(
                {**active_row, "date_type": "Date of Birth", **date_parts}
            )
        rows_by_table["feed_identifiers"].append(
            {**active_row, "row_id": entity_id, "id_number": id_number}
        )
        rows_by_table["feed_addresses"].append(
            {**active_row, "row_id": entity_id, "address": address, "city": "Oslo"}
        )

    for entity_id in range(900):
        is_common = rng.random() < 1 / 3
        name, birth_date, id_number = (
            "Jon Common" if is_common else random_name(rng),
            random_birth_date(),
            f"P{entity_id}",
        )
        address = "1 Mailbox Row" if rng.random() < 0.1 else f"{entity_id} Main St"
        add_entity(entity_id, name, [birth_date], id_number, address)

        copy_id = entity_id + 1000
        variant = rng.choice(
            ["respelt", "misspelt", "second birth", "namesake", *[None] * 12]
        )
        if variant == "respelt":
            copy_name = rng.choice(
                [
                    name.upper(),
                    ", ".join(name.split()[::-1]),
                    name.replace("o", "ó"),
                    name + "y",
                ]
            )
            copy_id_number = id_number if is_common or rng.random() < 0.5 else "N/A"
            add_entity(
                copy_id,
                copy_name,
                [birth_date[: rng.choice([1, 3, 3])]],
                copy_id_number,
                rng.choice([address, "Unknown"]),
            )
        elif variant == "misspelt":
            position = rng.choice([0, 2, 4])
            add_entity(
                copy_id,
                name[:position] + "z" + name[position + 1 :],
                [birth_date],
                "N/A",
                "Unknown",
            )
        elif variant == "second birth":
            add_entity(
                copy_id, name, [random_birth_date(), birth_date], "N/A", "Unknown"
            )
        elif variant == "namesake":
            add_entity(
                copy_id,
                name,
                [random_birth_date()],
                f"P{copy_id}",
                f"{copy_id} Main St",
            )
        pairs_by_variant[variant].add((copy_id, entity_id))
    del pairs_by_variant[None]
    return {
        name: table(spark, name, rows) for name, rows in rows_by_table.items()
    }, dict(pairs_by_variant)


@pytest.mark.parametrize(
    "block_size", [2, 1000], ids=["narrowed blocks", "all pairs of each block"]
)
def test_entity_resolution_merges_duplicates_but_not_namesakes(
    planted_feed, block_size
):
    feed, pairs_by_variant = planted_feed
    resolved_rows = duplicates.resolve_entities(feed, block_size=block_size).collect()
    merged_pairs = {
        (row.entity_id, row.party_id)
        for row in resolved_rows
        if row.entity_id != row.party_id
    }
    assert_same_rows(
        [row[:1] for row in resolved_rows], feed["feed_entities"].select("entity_id")
    )

    true_pairs = [
        pairs for variant, pairs in pairs_by_variant.items() if variant != "namesake"
    ]
    assert all(len(merged_pairs & pairs) >= 0.95 * len(pairs) for pairs in true_pairs)
    assert len(merged_pairs & set().union(*true_pairs)) >= 0.95 * len(merged_pairs)
    assert not merged_pairs & pairs_by_variant["namesake"]


# Synthetic romanisation in which some characters map to two Latin letters and one maps to the empty string.
CYRILLIC_TO_LATIN = {
    **dict(zip("абдегиклмнопрсту", "abdegiklmnoprstu")),
    "ж": "zh",
    "ш": "sh",
    "ь": "",
    " ": " ",
}


def random_cyrillic_name(rng: random.Random) -> tuple[str, str]:
    name = random_name(rng).translate(
        {
            ord(latin): letter
            for letter, latin in CYRILLIC_TO_LATIN.items()
            if len(latin) == 1
        }
    )
    position = rng.randrange(1, 6)
    name = name[:position] + rng.choice(["", "", "ж", "ш", "ь"]) + name[position:]
    return name, "".join(CYRILLIC_TO_LATIN[letter] for letter in name)


def test_transliterates_unseen_names_from_learned_letters_and_syllables(spark):
    rng = random.Random(3)
    syllables = dict(
        zip("山川田中木林𠀁", ["sha", "chu", "tia", "zho", "mui", "lin", "kao"])
    )
    examples = [random_cyrillic_name(rng) for _ in range(200)]
    han_names = ["".join(rng.choices(list(syllables), k=4)) for _ in range(40)]
    examples += [(name, "".join(map(syllables.get, name))) for name in han_names]
    rng.shuffle(examples)
    held_out = dict(examples[:60])
    training = [example for example in examples if example[0] not in held_out]

    spellings_df = transliteration.learn_spellings(
        frame(spark, "foreign string, latin string", sorted(set(training)))
    )
    transliterated_df = transliteration.transliterate(
        frame(spark, "foreign string", [(name,) for name in held_out]), spellings_df
    )
    assert_same_rows(transliterated_df, held_out.items())


def test_learns_mapping_from_single_character_to_whole_word(spark):
    examples = [
        ("社", "corporation"),
        ("行", "marketplace"),
        ("社行", "corporationmarketplace"),
    ]
    spellings_df = transliteration.learn_spellings(
        frame(spark, "foreign string, latin string", examples)
    )
    assert_same_rows(spellings_df.select("character", "spelling"), examples[:2])


def test_matches_name_without_latin_spelling_to_payer(spark):
    rng, names, aliases = random.Random(4), [], []
    for entity_id in range(150):
        cyrillic, latin = random_cyrillic_name(rng)
        entity = {"entity_id": entity_id, "version": "1"}
        names.append({**entity, "alt_id": 0, "name": latin.title(), "name_bits": 3})
        names.append({**entity, "alt_id": 1, "name": cyrillic})
        aliases.append({"entity_id": entity_id, "alt_id": 1, "subtype": "OSN"})
    names += [
        {"entity_id": 999, "name": "Саша Жукональ"},
        {"entity_id": None, "name": "Саша"},
        {"entity_id": 5},
    ]
    payers = [
        "Sasha  ZHUKONAL",
        "Sasha Zhukonál",
        "Sacha Zhukonal",
        "Masha Zhukova",
        "Саша Жукональ",
    ]
    messages_df = table(
        spark,
        "messages",
        [make_payment(message_id, payer) for message_id, payer in enumerate(payers)],
    )

    feed = table(spark, "feed_names", names), table(spark, "feed_aliases", aliases)
    assert_same_rows(
        transliteration.match_across_scripts(*feed, messages_df).select(
            "entity_id", "first_message_id", "distance"
        ),
        [(999, 0, 0), (999, 1, 0), (999, 2, 1)],
    )

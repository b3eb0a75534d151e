"""Enrich watchlist candidates with entity attributes other than the name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from vigilist.functions.dates import format_partial_date
from vigilist.functions.flags import is_active, is_live
from vigilist.functions.text import (
    truncate_to_width,
    normalize_text,
    is_one_of,
    map_values,
    parse_integer,
    code_if_not_blank,
    null_if_too_long,
)
from vigilist.operators.bloom import build_bloom_predicate
from vigilist.operators.grouping import bounded_string_rollup
from vigilist.operators.joins import having_partner, skew_join, union_all
from vigilist.operators.sequences import assign_ids, highest_id
from vigilist.plans.sync.candidates import matches_strength_mask, main_candidates
from vigilist.plans.sync.staging import ADDRESS_WIDTH, ID_NUMBER_WIDTH, PLACE_WIDTH
from vigilist.sources.settings import Settings
from vigilist.sources.tables import Tables

GENDER_CODES = {"Male": "M", "Female": "F"}
OVERFLOW_NOTICE = "See the source feed"


def is_birth_date() -> Column:
    return is_one_of("date_type", "Date of Birth")


def aggregate_gender_code() -> Column:
    """Aggregate an entity's gender: 'F' if any row is female, else 'M' if any row is male, else null."""
    return F.min(map_values("gender", GENDER_CODES))


def build_entity_profiles(
    tables: Tables, id_code: str | None, entity_filter: Column | None = None
) -> DataFrame:
    """Return each entity's gender and first non-deleted address, identifier and birth date, in watchlist format.

    The four tables are unioned and aggregated once instead of being joined one by one. An optional
    ``entity_filter`` on ``entity_id`` is pushed down to each table scan.
    """

    def select_live_struct(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.filter(is_live()).select(
            "entity_id", struct("row_id", *columns).alias(name)
        )

    unioned = union_all(
        [
            select_live_struct(
                tables["feed_addresses"], "place", "address", "city", "country"
            ),
            select_live_struct(
                tables["feed_identifiers"], "paper", "id_type", "id_number"
            ),
            select_live_struct(
                tables["feed_dates"].filter(is_birth_date()),
                "birth",
                "year_part",
                "month_part",
                "day_part",
            ),
            tables["feed_entities"].filter(is_live()).select("entity_id", "gender"),
        ]
    )
    filtered = unioned if entity_filter is None else unioned.filter(entity_filter)
    profiles = filtered.groupBy("entity_id").agg(
        *[F.min(name).alias(name) for name in ("place", "paper", "birth")],
        aggregate_gender_code().alias("gender"),
    )
    return profiles.select(
        "entity_id",
        null_if_too_long("place.address", ADDRESS_WIDTH).alias("address"),
        truncate_to_width("place.city", PLACE_WIDTH).alias("city"),
        truncate_to_width("place.country", PLACE_WIDTH).alias("country"),
        code_if_not_blank("paper.id_type", id_code).alias("id_type"),
        truncate_to_width("paper.id_number", ID_NUMBER_WIDTH).alias("id_number"),
        format_partial_date(
            "birth.year_part", "birth.month_part", "birth.day_part"
        ).alias("dob"),
        "gender",
    )


def build_candidate_prefilter(tables: Tables, settings: Settings) -> Column:
    """Build a Bloom filter predicate for main candidate entity ids. Allows false positives; scans only ids and bit flags."""
    selected_names = tables["feed_names"].filter(
        matches_strength_mask(settings.strength_mask)
    )
    return build_bloom_predicate(
        selected_names, "entity_id", tables["feed_entities"].count()
    )


def build_main_snapshot(tables: Tables, settings: Settings) -> DataFrame:
    """Left join main candidates to their entity profiles. Profile columns are null for unmatched candidates."""
    candidates = main_candidates(tables["feed_names"], settings.strength_mask)
    profiles = build_entity_profiles(
        tables, settings.id_code, build_candidate_prefilter(tables, settings)
    )
    return skew_join(candidates, profiles, ["entity_id"], "left")


def aggregate_reference_titles(
    references: DataFrame, notice: str = OVERFLOW_NOTICE
) -> DataFrame:
    """Concatenate the titles of the official lists each entity is on, using ``notice`` if the result is too long."""
    titles = bounded_string_rollup(references, "entity_id", "list_ref", ADDRESS_WIDTH)
    return titles.select(
        "entity_id",
        col("value_count").alias("ref_count"),
        "full_length",
        when(col("full_length") >= ADDRESS_WIDTH, notice)
        .otherwise(col("text"))
        .alias("refs"),
    )


def with_existing_ids(
    candidates: DataFrame, entries: DataFrame, group_id: int
) -> DataFrame:
    """Add ``existing_id``: the lowest id among the group's active entries for the same entity and name.

    Unlike the merge, this parses ``entity_ref`` as an integer, so an entry for '007' matches entity 7.
    """
    active_ids = (
        entries.filter((col("group_id") == group_id) & is_active())
        .groupBy(
            parse_integer("entity_ref").alias("entity_id"),
            normalize_text("name").alias("name_key"),
        )
        .agg(F.min("entry_id").alias("existing_id"))
    )
    keyed_candidates = candidates.withColumn("name_key", normalize_text("name"))
    return keyed_candidates.join(active_ids, ["entity_id", "name_key"], "left").select(
        *candidates.columns, "existing_id"
    )


def build_ownership_details(
    candidates: DataFrame,
    references: DataFrame,
    entries: DataFrame,
    group_id: int,
    notice: str = OVERFLOW_NOTICE,
) -> DataFrame:
    """Assign each ownership candidate an ``entry_id`` and add its reference titles as ``address``.

    A candidate without an active entry is allocated a new id, even if the merge then reactivates a
    deleted entry with its original id. This causes the gaps in the ownership list's id sequence.
    """
    resolved = with_existing_ids(candidates, entries, group_id).withColumn(
        "entry_id", col("existing_id")
    )
    with_ids = assign_ids(
        resolved,
        "entry_id",
        highest_id(entries, "entry_id"),
        order=["entity_id", normalize_text("name")],
    )
    titles = aggregate_reference_titles(
        having_partner(references, with_ids, ["entity_id"]), notice
    )
    enriched = skew_join(
        with_ids,
        titles.select("entity_id", col("refs").alias("address")),
        ["entity_id"],
        "left",
    )
    return enriched.select(*candidates.columns, "address", "existing_id", "entry_id")

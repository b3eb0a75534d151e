"""Select the candidate feed names for each watchlist."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and

from vigilist.functions.flags import is_live, has_any_bit
from vigilist.functions.text import normalize_text, is_one_of
from vigilist.operators.joins import skew_join
from vigilist.plans.sync.staging import is_valid_name
from vigilist.sources.tables import Tables

# Bit flags in ``feed_names.name_bits``.
SCREENING_ELIGIBLE_BIT = 1
PRIMARY_NAME = 2

# The alias subtype of a name in its original script.
ORIGINAL_SCRIPT = "OSN"

# Ownership and control categories, spelled exactly as in the feed. Two contain an en dash.
OWNERSHIP_CATEGORIES = (
    "OFAC Related - Majority Owned",
    "OFAC Related – Control",
    "OFAC - Regional Sanctions Related - Majority Owned",
    "OFAC - Regional Sanctions Related - Control",
    "EU Related - Majority Owned",
    "EU Related - Control",
    "EU - Regional Sanctions Related - Majority Owned",
    "EU - Regional Sanctions Related – Control",
)


def get_latest_names(names: DataFrame) -> DataFrame:
    """Deduplicate by entity and normalized name, keeping the spelling that sorts first and the highest version."""
    return (
        names.groupBy("entity_id", normalize_text("name").alias("name_key"))
        .agg(F.min("name").alias("name"), F.max("version").alias("version"))
        .drop("name_key")
    )


def matches_strength_mask(strength_mask: int) -> Column:
    """Check whether a name row is eligible for screening and its strength bits overlap the mask."""
    return has_any_bit("name_bits", SCREENING_ELIGIBLE_BIT) & has_any_bit(
        "strength_bits", strength_mask
    )


def is_eligible(strength_mask: int) -> Column:
    return is_valid_name() & matches_strength_mask(strength_mask)


def main_candidates(names: DataFrame, strength_mask: int) -> DataFrame:
    """Select names for the main list, regardless of the entity's status, deletion flag and categories."""
    return get_latest_names(names.filter(is_eligible(strength_mask)))


def is_current_entity() -> Column:
    """Check whether a ``feed_entities`` row has a non-null status other than 'Inactive'."""
    return ~is_one_of("status", "Inactive")


def is_in_category(categories: Sequence[str]) -> Column:
    """Check whether a ``feed_categories`` row is not deleted and has one of the given categories."""
    return is_live() & is_one_of("category", *categories)


def is_original_script() -> Column:
    """Check whether a ``feed_aliases`` row is an original-script name. Never evaluates to null."""
    return is_one_of("subtype", ORIGINAL_SCRIPT).eqNullSafe(True)


def get_original_script_aliases(aliases: DataFrame) -> DataFrame:
    """Return the ``(entity_id, alt_id)`` pairs whose rows all have the original-script subtype."""
    alias_flags = aliases.groupBy("entity_id", "alt_id").agg(
        bool_and(is_original_script()).alias("only_script")
    )
    return alias_flags.filter("only_script").drop("only_script")


def ownership_candidates(
    tables: Tables, categories: Sequence[str] = OWNERSHIP_CATEGORIES
) -> DataFrame:
    """Select the names of current entities in any of the categories, excluding original-script aliases."""
    current_ids = (
        tables["feed_entities"]
        .filter(is_current_entity())
        .select("entity_id")
        .distinct()
    )
    in_category_ids = (
        tables["feed_categories"]
        .filter(is_in_category(categories))
        .select("entity_id")
        .distinct()
    )
    eligible_ids = in_category_ids.join(current_ids, "entity_id")

    names = skew_join(
        tables["feed_names"].filter(is_valid_name()),
        eligible_ids,
        ["entity_id"],
        "left_semi",
    )
    script_aliases = get_original_script_aliases(tables["feed_aliases"])
    return get_latest_names(
        skew_join(names, script_aliases, ["entity_id", "alt_id"], "left_anti")
    )

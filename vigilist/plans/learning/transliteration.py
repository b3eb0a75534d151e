"""Transliterate non-Latin names using a character mapping learnt from the feed's aliases.

Each character maps to its most frequent Latin spelling: one or two letters for alphabetic
scripts and a syllable for Han characters. No script is hard-coded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    trim,
)

from vigilist.functions.flags import has_any_bit
from vigilist.functions.text import ColumnOrName, has_non_latin_letter, strip_accents
from vigilist.operators.grouping import mode_per_key
from vigilist.operators.joins import having_partner, skew_join
from vigilist.operators.similarity import edit_distance_pairs
from vigilist.plans.screening.coverage import party_totals
from vigilist.plans.sync.candidates import PRIMARY_NAME, is_original_script
from vigilist.plans.sync.staging import is_valid_name
from vigilist.sources.scratch import pin

# Allow one edit between a transliteration and a party name per this many characters, up to two edits.
_CHARACTERS_PER_EDIT = 7


def plain(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace."""
    return trim(regexp_replace(strip_accents(lower(text)), r"[\s\p{Z}]+", " "))


def build_training_pairs(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return distinct pairs of original-script alias (``foreign``) and most frequent primary name (``latin``)."""
    names = names.filter(is_valid_name())
    script_aliases = aliases.filter(is_original_script())
    non_latin = having_partner(
        names.filter(has_non_latin_letter("name")),
        script_aliases,
        ["entity_id", "alt_id"],
    )
    primary = names.filter(
        has_any_bit("name_bits", PRIMARY_NAME) & ~has_non_latin_letter("name")
    )
    latin = mode_per_key(primary, ["entity_id"], "name").select(
        "entity_id", plain("name").alias("latin")
    )
    pairs = skew_join(
        non_latin.select("entity_id", plain("name").alias("foreign")),
        latin,
        ["entity_id"],
    )
    return pairs.filter(col("latin") != "").select("foreign", "latin").distinct()


def _explode_characters(df: DataFrame) -> DataFrame:
    characters = regexp_extract_all("foreign", lit("(?s)."), 0)
    return df.select("*", posexplode(characters).alias("position", "character"))


def _with_spellings(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add a ``spellings`` array with one element per character of ``foreign``.

    Input rows must be distinct. Unmapped characters are left unchanged.
    """
    mapped = skew_join(
        _explode_characters(df),
        mapping.select("character", "spelling"),
        ["character"],
        "left",
    )
    ordered = sort_array(
        collect_list(
            struct("position", coalesce("spelling", "character").alias("spelling"))
        )
    )
    return mapped.groupBy(*df.columns).agg(ordered["spelling"].alias("spellings"))


def _votes_by_even_split(pairs: DataFrame) -> DataFrame:
    """Split the Latin name into one fixed-width segment per character, where possible, and emit each as a vote."""
    width = ceil(length("latin") / length("foreign")).cast("int")
    splittable = pairs.filter(length("latin") > width * (length("foreign") - 1))
    segment = substr("latin", col("position") * width + 1, width)
    return _explode_characters(splittable).select(
        "character", segment.alias("spelling")
    )


def _votes_by_remainder(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Emit the remaining substring as a character's vote when the mapped prefix and suffix match the Latin name."""
    position = col("position")
    latin = col("latin")
    prefix = array_join(F.slice("spellings", 1, position), "")
    suffix = array_join(F.slice("spellings", position + 2, size("spellings")), "")
    remaining_length = length(latin) - length("before") - length("after")
    return (
        _explode_characters(_with_spellings(pairs, mapping))
        .withColumns({"before": prefix, "after": suffix})
        .filter(latin.startswith(col("before")) & latin.endswith(col("after")))
        .filter(remaining_length >= 0)
        .select(
            "character",
            substr(latin, length("before") + 1, remaining_length).alias("spelling"),
        )
    )


def learn_spellings(pairs: DataFrame, refinements: int = 1) -> DataFrame:
    """Learn a mapping from each ``character`` to its most likely ``spelling``, with the vote ``frequency``.

    The mapping is initialised from fixed-width splits. Each refinement uses names whose other characters
    are already mapped to infer spellings of irregular width, such as a letter written 'zh' or omitted.
    """
    pairs = pin(pairs)
    initial_votes = _votes_by_even_split(pairs)
    mapping = mode_per_key(initial_votes, ["character"], "spelling")
    for _ in range(refinements):
        mapping = pin(
            mode_per_key(
                initial_votes.union(_votes_by_remainder(pairs, mapping)),
                ["character"],
                "spelling",
            )
        )
    return mapping


def transliterate(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the ``transliteration`` of ``foreign`` to each distinct row."""
    return _with_spellings(names, mapping).select(
        *names.columns, array_join("spellings", "").alias("transliteration")
    )


def match_across_scripts(
    names: DataFrame, aliases: DataFrame, messages: DataFrame
) -> DataFrame:
    """Transliterate non-Latin feed names and fuzzy-match them to Latin-script payment parties."""
    non_latin_names = (
        names.filter(isnotnull("entity_id") & has_non_latin_letter("name"))
        .groupBy("entity_id", plain("name").alias("foreign"))
        .agg(F.min("name").alias("name"))
    )
    transliterated = pin(
        transliterate(
            non_latin_names, learn_spellings(build_training_pairs(names, aliases))
        )
    )
    parties = pin(
        party_totals(messages)
        .filter(~has_non_latin_letter("party_key"))
        .withColumn("latin", plain("party_key"))
    )

    matches = edit_distance_pairs(
        transliterated, "transliteration", parties, "latin", max_edits=2
    )
    matches = matches.filter(col("distance") * _CHARACTERS_PER_EDIT <= length("latin"))
    return skew_join(
        transliterated, matches.join(parties, "latin"), ["transliteration"]
    ).select(
        "entity_id",
        "name",
        "transliteration",
        "party_key",
        "distance",
        "message_count",
        "first_message_id",
    )

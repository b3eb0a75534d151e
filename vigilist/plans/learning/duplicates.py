"""Entity resolution: find feed entities that refer to the same party.

Implements unsupervised Fellegi-Sunter record linkage. The u-probabilities (how often unrelated
entities agree on a field by chance) are computed from the whole feed. The m-probabilities (how often
true duplicates agree) and the number of duplicates are estimated by expectation-maximisation from the
agreement patterns of the candidate pairs. Entities with the same name are therefore merged only when
the evidence exceeds chance agreement.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from vigilist.functions.dates import format_partial_date
from vigilist.functions.flags import is_live, has_any_bit
from vigilist.functions.text import is_blank, map_values, words
from vigilist.operators.graph import connected_components
from vigilist.operators.grouping import first_row_per_key, find_duplicate_keys
from vigilist.operators.joins import fan_out_join, skew_join, union_all
from vigilist.operators.similarity import edit_distance_pairs
from vigilist.plans.networks.entities import (
    extract_address_keys,
    extract_identifier_keys,
)
from vigilist.plans.sync.candidates import PRIMARY_NAME
from vigilist.plans.sync.details import GENDER_CODES, is_birth_date
from vigilist.sources.scratch import pin
from vigilist.sources.tables import Tables

DIFFERS = "differs"

# Agreement kinds per field, from strongest to weakest, with their prior m-probabilities.
PRIOR_SHARES = {
    "names": {
        "name": 0.70,
        "near_name": 0.10,
        "name_consonants": 0.04,
        "common_name": 0.10,
        DIFFERS: 0.06,
    },
    "numbers": {"number": 0.60, DIFFERS: 0.40},
    "addresses": {"address": 0.45, "common_address": 0.05, DIFFERS: 0.50},
    "births": {"birth_date": 0.70, "birth_year": 0.25, DIFFERS: 0.05},
    "genders": {"gender": 0.98, DIFFERS: 0.02},
}

# Pseudo-count: the prior has the same weight as this many observed duplicates.
_PRIOR_WEIGHT = 20
_EM_ITERATIONS = 50

# A match must agree on one of these fields; birth date and gender alone cannot identify a party.
_IDENTIFYING_FIELDS = ("names", "numbers", "addresses")

# Maps an agreement kind to the stronger kind that implies it.
_IMPLIED_BY = {"name_consonants": "name", "birth_year": "birth_date"}

# A name or address shared by more entities than this gets a separate, weaker agreement kind.
_MAX_RARE_FREQUENCY = 8

Shares = dict[str, dict[str, float]]


def _get_agreement_kinds(field: str) -> list[str]:
    return [kind for kind in PRIOR_SHARES[field] if kind != DIFFERS]


def _has_field(kinds_col: str, field: str) -> Column:
    return arrays_overlap(kinds_col, lit(_get_agreement_kinds(field)))


def _build_near_name_facts(names: DataFrame) -> DataFrame:
    """Find spelling pairs at edit distance 1 and add the pair key ``both`` to entities with either spelling."""
    spellings = names.filter(col("spelling") != "").select("spelling")
    similar_pairs = edit_distance_pairs(
        spellings.toDF("one"), "one", spellings.toDF("other"), "other", max_edits=1
    )
    pair_keys = similar_pairs.filter(col("one") < col("other")).select(
        concat_ws("/", "one", "other").alias("both"),
        explode(array("one", "other")).alias("spelling"),
    )
    return fan_out_join(names, pin(pair_keys), ["spelling"])


def extract_entity_facts(tables: Tables) -> DataFrame:
    """Return distinct (entity_id, kind, value) facts with hashed values.

    Names are normalised to ignore accents, punctuation and word order.
    """

    def to_facts(df: DataFrame, **values: Column) -> DataFrame:
        structs = [
            struct(lit(kind).alias("kind"), value.alias("value"))
            for kind, value in values.items()
        ]
        return df.select("entity_id", inline(array(*structs)))

    def join_sorted(tokens: Column) -> Column:
        return array_join(sort_array(tokens), " ")

    raw_names = tables["feed_names"].select("entity_id", "name").dropna().distinct()
    names = pin(
        raw_names.select(
            "entity_id", array_join(words("name"), " ").alias("spelling")
        ).distinct()
    )
    consonants = trim(join_sorted(split(translate("spelling", "aeiouy", ""), " ")))
    births = tables["feed_dates"].filter(is_live() & is_birth_date())
    full_date = when(
        isnotnull("month_part") & isnotnull("day_part"), format_partial_date()
    )
    all_facts = union_all(
        [
            to_facts(
                names,
                name=join_sorted(split("spelling", " ")),
                name_consonants=consonants,
            ),
            to_facts(_build_near_name_facts(names), near_name=col("both")),
            to_facts(
                births,
                birth_date=full_date,
                birth_year=regexp_extract("year_part", "[0-9]{4}", 0),
            ),
            to_facts(
                extract_identifier_keys(tables["feed_identifiers"]),
                number=col("number_key"),
            ),
            to_facts(
                extract_address_keys(tables["feed_addresses"]),
                address=concat_ws(", ", "address_key", "city_key"),
            ),
            to_facts(
                tables["feed_entities"].filter(is_live()),
                gender=map_values("gender", GENDER_CODES),
            ),
        ]
    )
    valid_facts = all_facts.filter(isnotnull("entity_id") & (col("value") != ""))
    return valid_facts.withColumn("value", xxhash64("value")).distinct()


def _find_shared_facts(facts: DataFrame) -> DataFrame:
    """Return facts shared by multiple entities, with the entity count in ``holders``."""
    shared_values = find_duplicate_keys(facts, ["kind", "value"]).withColumnRenamed(
        "row_count", "holders"
    )
    kind = col("kind")
    is_common = col("holders") > _MAX_RARE_FREQUENCY
    adjusted_kind = (
        when(is_common & kind.isin(_get_agreement_kinds("names")), "common_name")
        .when(
            is_common & kind.isin(_get_agreement_kinds("addresses")), "common_address"
        )
        .otherwise(kind)
    )
    shared = skew_join(facts, shared_values, ["kind", "value"])
    return shared.select(
        "entity_id",
        adjusted_kind.alias("kind"),
        xxhash64("kind", "value").alias("value"),
        "holders",
    )


def _find_candidate_pairs(
    shared_facts: DataFrame, entities: DataFrame, block_size: int
) -> DataFrame:
    """Generate candidate pairs (a, b) by blocking.

    They yield the same parties and best matches as comparing all pairs that share an identifying value.

    A block contains the entities that share one value in each of a subset of fields. Blocks of up to
    ``block_size`` entities emit all pairs. In an oversized block, entities with the same populated fields
    score equally unless they agree on more, so each member is paired only with the lowest id of each such
    group. The block is then split into sub-blocks on every further value that could add agreement.
    """
    fields = list(PRIOR_SHARES)
    field_index = coalesce(
        *[
            when(col("kind").isin(_get_agreement_kinds(name)), i)
            for i, name in enumerate(fields)
        ]
    )
    populated_fields = entities.select(
        "entity_id",
        F.hash(*[_has_field("kinds", name) for name in fields]).alias("filled"),
    )
    facts = shared_facts.withColumn("field", field_index)
    # Entities that share a rarer identifying value are already paired in that value's own block.
    sub_block_facts = facts.filter(
        (col("holders") > block_size) | (col("field") >= len(_IDENTIFYING_FIELDS))
    )

    identifying_facts = skew_join(
        facts.filter(col("field") < len(_IDENTIFYING_FIELDS)),
        populated_fields,
        ["entity_id"],
    )
    members = identifying_facts.select(
        "entity_id", "filled", col("value").alias("block"), col("field").alias("last")
    )
    pairs = []
    while True:
        members = pin(
            skew_join(members, find_duplicate_keys(members, ["block"]), ["block"])
        )
        is_oversized = col("row_count") > block_size
        group_key = when(is_oversized, col("filled")).otherwise(col("entity_id"))
        representatives = (
            members.groupBy("block", group_key)
            .agg(F.min("entity_id").alias("first"))
            .select("block", "first")
        )
        paired = skew_join(members, representatives, ["block"]).filter(
            col("entity_id") != col("first")
        )
        pairs.append(
            paired.select(
                least("entity_id", "first").alias("a"),
                greatest("entity_id", "first").alias("b"),
            )
        )

        oversized_blocks = members.filter(is_oversized).drop("row_count")
        if oversized_blocks.isEmpty():
            return union_all(pairs).distinct()
        members = (
            fan_out_join(
                oversized_blocks,
                sub_block_facts.select("entity_id", "value", "field"),
                ["entity_id"],
            )
            .filter(col("field") > col("last"))
            .select(
                "entity_id",
                "filled",
                xxhash64("block", "value").alias("block"),
                col("field").alias("last"),
            )
        )


def _compare_pairs(
    pairs: DataFrame, shared_facts: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each pair's outcome per field: the strongest agreement, 'differs', or null if either lacks the field."""
    for side in "ab":
        pairs = skew_join(
            pairs, entities.toDF(side, f"kinds_{side}", f"facts_{side}"), [side]
        )
    a_is_smaller = col("facts_a") <= col("facts_b")
    # Join on the entity with fewer facts to limit fan-out from very large entities.
    oriented = pairs.withColumns(
        {
            "entity_id": when(a_is_smaller, col("a")).otherwise(col("b")),
            "partner": when(a_is_smaller, col("b")).otherwise(col("a")),
        }
    )
    pair_facts = skew_join(oriented, shared_facts, ["entity_id"])
    partner_facts = shared_facts.withColumnRenamed("entity_id", "partner")
    pair_agreements = (
        skew_join(pair_facts, partner_facts, ["partner", "kind", "value"])
        .groupBy("a", "b", "kinds_a", "kinds_b")
        .agg(collect_set("kind").alias("agreed"))
    )

    def compare_field(field: str) -> Column:
        agreements = [
            when(array_contains("agreed", kind), kind)
            for kind in _get_agreement_kinds(field)
        ]
        return coalesce(
            *agreements,
            when(_has_field("kinds_a", field) & _has_field("kinds_b", field), DIFFERS),
        )

    return pair_agreements.select(
        "a", "b", *[compare_field(field).alias(field) for field in PRIOR_SHARES]
    )


def _count_possible_pairs(entity_count: int) -> float:
    return max(entity_count * (entity_count - 1) / 2, 1.0)


def _estimate_chance_shares(
    shared_facts: DataFrame, entities: DataFrame
) -> tuple[Shares, float]:
    """Return the u-probabilities and the total number of entity pairs, using only aggregate counts."""
    # A common name has one value per agreement kind, all matching the same entities, so take the max, not the sum.
    other_count = col("holders") - 1
    partner_count = when(col("kind") == "common_name", F.max(other_count)).otherwise(
        F.sum(other_count)
    )
    per_entity = shared_facts.groupBy("entity_id", "kind").agg(
        partner_count.alias("partners")
    )
    agreement_counts = dict(
        per_entity.groupBy("kind").agg(F.sum("partners") / 2).collect()
    )
    field_counts = [
        count_if(_has_field("kinds", field)).alias(field) for field in PRIOR_SHARES
    ]
    entity_counts = entities.agg(F.count("*").alias("entities"), *field_counts).first()

    u_probs: Shares = {}
    for field in PRIOR_SHARES:
        pair_counts = {
            kind: max(
                agreement_counts.get(kind, 0.0)
                - agreement_counts.get(_IMPLIED_BY.get(kind), 0.0),
                1.0,
            )
            for kind in _get_agreement_kinds(field)
        }
        pair_counts[DIFFERS] = max(
            _count_possible_pairs(entity_counts[field]) - sum(pair_counts.values()), 1.0
        )
        u_probs[field] = {
            outcome: count / sum(pair_counts.values())
            for outcome, count in pair_counts.items()
        }
    return u_probs, _count_possible_pairs(entity_counts["entities"])


@dataclass(frozen=True)
class MatchModel:
    """The prior odds that two entities match, and the likelihood ratio of each comparison outcome."""

    prior_odds: float
    factors: Shares

    def probability_of(self, pattern: dict[str, str]) -> float:
        odds = self.prior_odds * prod(
            self.factors[field][outcome] for field, outcome in pattern.items()
        )
        return odds / (1 + odds)

    def probability(self) -> Column:
        odds = lit(self.prior_odds)
        for field, factors in self.factors.items():
            outcome_factors = [
                when(col(field) == outcome, factor)
                for outcome, factor in factors.items()
            ]
            odds = odds * coalesce(*outcome_factors, lit(1.0))
        return odds / (1 + odds)


def _estimate_likelihood_ratios(
    priors: dict[str, float], counts: Counter, u_probs: dict[str, float]
) -> dict[str, float]:
    """Estimate each outcome's m/u likelihood ratio, capped at the ratio of any stronger outcome."""
    ratios = [
        (counts[outcome] + _PRIOR_WEIGHT * prior)
        / (counts.total() + _PRIOR_WEIGHT)
        / u_probs[outcome]
        for outcome, prior in priors.items()
    ]
    return dict(zip(priors, accumulate(ratios, min)))


def fit_match_model(
    comparisons: DataFrame, u_probs: Shares, total_pairs: float
) -> MatchModel:
    """Fit the model by EM on the driver; five fields allow only a few hundred agreement patterns."""
    rows = comparisons.groupBy(*PRIOR_SHARES).count().orderBy(*PRIOR_SHARES).collect()
    patterns = [
        ({field: row[field] for field in PRIOR_SHARES if row[field]}, row["count"])
        for row in rows
    ]

    duplicate_count = sum(count for _, count in patterns) / 2
    outcome_counts = {field: Counter() for field in PRIOR_SHARES}
    for _ in range(_EM_ITERATIONS):
        factors = {
            field: _estimate_likelihood_ratios(
                PRIOR_SHARES[field], outcome_counts[field], u_probs[field]
            )
            for field in PRIOR_SHARES
        }
        model = MatchModel((duplicate_count + 1) / total_pairs, factors)

        duplicate_count, outcome_counts = 0.0, {
            field: Counter() for field in PRIOR_SHARES
        }
        for pattern, count in patterns:
            expected_matches = count * model.probability_of(pattern)
            duplicate_count += expected_matches
            for field, outcome in pattern.items():
                outcome_counts[field][outcome] += expected_matches
    return model


def score_candidate_pairs(tables: Tables, block_size: int) -> DataFrame:
    """Return candidate pairs (a, b) with their comparison outcome per field and ``match_probability``."""
    facts = pin(extract_entity_facts(tables))
    shared_facts = pin(_find_shared_facts(facts))
    entities = facts.groupBy("entity_id").agg(
        sort_array(collect_set("kind")).alias("kinds"), F.count("*")
    )

    pairs = _find_candidate_pairs(shared_facts, entities, block_size)
    comparisons = pin(_compare_pairs(pairs, shared_facts.drop("holders"), entities))
    model = fit_match_model(
        comparisons, *_estimate_chance_shares(shared_facts, entities)
    )
    return comparisons.withColumn("match_probability", model.probability())


def _display_names(names: DataFrame) -> DataFrame:
    """Return each entity's most frequent spelling, preferring primary names over aliases."""
    is_alias = ~has_any_bit("name_bits", PRIMARY_NAME).eqNullSafe(True)
    counts = (
        names.filter(~is_blank("name"))
        .groupBy("entity_id", "name", is_alias.alias("is_alias"))
        .count()
    )
    return first_row_per_key(
        counts, ["entity_id"], ["is_alias", -col("count"), "name"]
    ).select("entity_id", "name")


def resolve_entities(
    tables: Tables, min_probability: float = 0.5, block_size: int = 100
) -> DataFrame:
    """Return one row per entity with its resolved party and its best-matching other entity.

    ``party_id`` is the lowest entity id in the party, ``party_size`` is its entity count and
    ``party_name`` comes from its lowest-id entity that has a name. ``closest_entity_id`` and
    ``match_probability`` are null if the entity has no candidate pairs.
    """
    pairs = score_candidate_pairs(tables, block_size).select(
        "a", "b", "match_probability"
    )
    matches = pairs.filter(col("match_probability") >= min_probability)
    parties = connected_components(matches).toDF("entity_id", "party")
    symmetric_pairs = pairs.union(pairs.select("b", "a", "match_probability"))
    best_matches = first_row_per_key(
        symmetric_pairs.toDF("entity_id", "closest_entity_id", "match_probability"),
        ["entity_id"],
        [-col("match_probability"), "closest_entity_id"],
    )

    source_tables = (
        "feed_entities",
        "feed_names",
        "feed_addresses",
        "feed_identifiers",
        "feed_dates",
    )
    members = (
        union_all(tables[table].select("entity_id") for table in source_tables)
        .dropna()
        .distinct()
    )
    for lookup in (parties, best_matches, _display_names(tables["feed_names"])):
        members = members.join(lookup, "entity_id", "left")
    members = pin(members.withColumn("party", coalesce("party", "entity_id")))

    party_summary = members.groupBy("party").agg(
        F.min("entity_id").alias("party_id"),
        F.count("*").alias("party_size"),
        min_by("name", when(isnotnull("name"), col("entity_id"))).alias("party_name"),
    )
    return skew_join(members, party_summary, ["party"]).select(
        "entity_id",
        "party_id",
        "party_size",
        "party_name",
        "closest_entity_id",
        "match_probability",
    )

"""Cluster false hits into recurring themes, each a candidate for rule tuning."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, concat, desc, lit, struct

from vigilist.functions.text import words
from vigilist.operators.grouping import mode_per_key
from vigilist.operators.joins import skew_join
from vigilist.plans.learning.hit_context import FACETS, UNKNOWN, with_context
from vigilist.plans.screening.links import is_false_hit, is_true_hit
from vigilist.plans.screening.rules import result_counts
from vigilist.sources.scratch import pin

_PROFILE_COLUMNS = ("rule_name", *FACETS)
_HASHED_FEATURES = 2**12

# Features that explain why a rule fired are more informative about a false hit than payment features.
_FACET_WEIGHTS = {
    "rule": 2,
    "name_match": 3,
    "name_shape": 2,
    "channel": 1,
    "amount_band": 1,
}


def _weighted_profile_terms() -> Column:
    """Encode a profile as weighted terms, including rule name tokens so that related rules cluster together."""
    terms = [
        array_repeat(concat(lit(f"{facet}="), facet), weight)
        for facet, weight in _FACET_WEIGHTS.items()
    ]
    return concat(words("rule_name"), *terms)


def _with_themes(profiles: DataFrame, num_themes: int) -> DataFrame:
    """Fit k-means to the profiles, weighted by false-hit count, and add each profile's cluster as ``theme``."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    vectors = hasher.transform(profiles.withColumn("terms", _weighted_profile_terms()))
    training_data = vectors.filter(col("false_hits") > 0)
    if training_data.isEmpty():
        return profiles.withColumn("theme", lit(0))
    # Unlike the block solver, the row solver handles having fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_themes,
        weightCol="false_hits",
        predictionCol="theme",
        seed=1,
        maxIter=15,
        solver="row",
    )
    return kmeans.fit(training_data).transform(vectors)


def false_hit_themes(
    messages: DataFrame, hits: DataFrame, num_themes: int
) -> DataFrame:
    """Cluster the false hits into at most ``num_themes`` themes, largest first.

    For each facet and for the watchlist name, a theme reports the most frequent value and its share of the
    theme's false hits. ``true_hits`` counts the true hits that would be lost by suppressing the theme.
    K-means runs on distinct facet combinations, so iteration cost does not grow with the size of the hit log.
    """
    labelled = with_context(
        hits.filter(is_false_hit() | is_true_hit()).drop("rule_name"), messages
    )
    rule_names = mode_per_key(hits, ["rule_id"], "rule_name")
    hit_features = skew_join(labelled, rule_names, ["rule_id"], "left").fillna(
        UNKNOWN, subset="rule_name"
    )
    name_counts = pin(
        hit_features.groupBy(*_PROFILE_COLUMNS, "name_key").agg(*result_counts())
    )

    totals = [F.sum(column).alias(column) for column in ("false_hits", "true_hits")]
    profiles = _with_themes(
        pin(
            name_counts.groupBy(*_PROFILE_COLUMNS)
            .agg(*totals)
            .orderBy(*_PROFILE_COLUMNS)
        ),
        num_themes,
    )
    clustered = skew_join(
        name_counts, profiles.select(*_PROFILE_COLUMNS, "theme"), _PROFILE_COLUMNS
    )

    features = [*_PROFILE_COLUMNS, "name_key"]
    false_hits = col("false_hits")
    unpivoted = clustered.unpivot(["theme", "false_hits"], features, "trait", "value")
    modes = mode_per_key(unpivoted, ["theme", "trait"], "value", weight=false_hits)
    summary = (
        modes.groupBy("theme")
        .pivot("trait", features)
        .agg(F.max(struct("value", "frequency")))
    )

    columns = [
        "theme",
        "false_hits",
        "true_hits",
        (false_hits / (false_hits + col("true_hits"))).alias("false_rate"),
    ]
    for feature in features:
        columns.append(col(f"{feature}.value").alias(feature))
        columns.append(
            (col(f"{feature}.frequency") / false_hits).alias(f"{feature}_share")
        )
    theme_sizes = profiles.groupBy("theme").agg(*totals).filter(false_hits > 0)
    return (
        theme_sizes.join(summary, "theme")
        .select(*columns)
        .orderBy(desc("false_hits"), "theme")
    )

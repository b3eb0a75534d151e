"""Queries that run the machine learning jobs on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilist.plans.learning import duplicates, hit_scores, hit_themes, transliteration
from vigilist.sources.scratch import new_scratch_path
from vigilist.sources.tables import TableFolder, read_tables


def false_hit_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 6, 15),
    model_dir: str = "",
) -> DataFrame:
    """Predict the false-positive probability of hits since the cutoff, so likely true hits are reviewed first."""
    messages, hits = read_tables(spark, data_dir, "messages", "screening_hits")
    return hit_scores.false_hit_scores(
        messages, hits, cutoff, model_dir or new_scratch_path(spark, "model")
    )


def false_hit_themes(
    spark: SparkSession, data_dir: str, num_themes: int = 12
) -> DataFrame:
    """Cluster false hits by rule, name shape and payment context, returning one row per theme."""
    return hit_themes.false_hit_themes(
        *read_tables(spark, data_dir, "messages", "screening_hits"), num_themes
    )


def duplicate_entity_resolution(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Resolve feed entities into parties using their names, birth dates, identifiers and addresses."""
    return duplicates.resolve_entities(TableFolder(spark, data_dir), min_probability)


def cross_script_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match non-Latin feed names to Latin-script payment parties using a learnt transliteration."""
    return transliteration.match_across_scripts(
        *read_tables(spark, data_dir, "feed_names", "feed_aliases", "messages")
    )

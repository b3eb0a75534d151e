"""Network analysis queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vigilist.plans.networks import entities, payments
from vigilist.plans.sync.candidates import main_candidates
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import read_table, read_tables


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passport, tax or registration numbers shared by multiple feed entities."""
    return entities.shared_identifiers(read_table(spark, data_dir, "feed_identifiers"))


def linked_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed entities that are linked, directly or transitively, by shared identifiers or addresses."""
    return entities.linked_clusters(
        *read_tables(spark, data_dir, "feed_identifiers", "feed_addresses")
    )


def reference_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise entity overlap between official lists."""
    return entities.official_list_overlap(
        read_table(spark, data_dir, "feed_references")
    )


def similar_list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match main list candidate names across entities to find duplicates or easily confused parties."""
    names, settings = read_tables(spark, data_dir, "feed_names", "sync_settings")
    return entities.similar_names(
        main_candidates(names, read_settings(settings).strength_mask)
    )


def screening_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged messages linked by hits, such as resends and repair chains, into cases."""
    return payments.screening_cases(
        *read_tables(spark, data_dir, "messages", "screening_hits")
    )


def payment_exposure_hops(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Compute the number of payment hops between each party and a watchlisted name."""
    return payments.exposure_hops(
        *read_tables(spark, data_dir, "messages", "list_entries"), max_hops
    )

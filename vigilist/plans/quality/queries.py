"""Feed and watchlist data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vigilist.plans.quality import feed, lists
from vigilist.plans.sync.candidates import OWNERSHIP_CATEGORIES, main_candidates
from vigilist.sources.settings import read_settings
from vigilist.sources.tables import TableFolder, read_table


def name_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each feed name from its deliveries, linking each version to the next."""
    return feed.name_version_history(read_table(spark, data_dir, "feed_names"))


def orphan_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the feed's child tables that have no parent entity."""
    return feed.orphan_rows(TableFolder(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the feed to assess a delivery before it is synced."""
    return feed.column_profile(TableFolder(spark, data_dir))


def category_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that fail the ownership filter only on dashes or spacing, and count the excluded entities."""
    return feed.category_near_misses(
        read_table(spark, data_dir, "feed_categories"), OWNERSHIP_CATEGORIES
    )


def ownership_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed name rows by the first rule that excludes them from the ownership list."""
    return feed.ownership_exclusion_funnel(
        TableFolder(spark, data_dir), OWNERSHIP_CATEGORIES
    )


def retired_main_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that are deleted, inactive or missing in the feed but still have main list candidates."""
    tables = TableFolder(spark, data_dir)
    candidates = main_candidates(
        tables["feed_names"], read_settings(tables["sync_settings"]).strength_mask
    )
    return feed.retired_candidates(candidates, tables["feed_entities"])


def conflicting_entity_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with multiple addresses, identifiers or birth dates. The list keeps only the first of each."""
    return feed.conflicting_details(TableFolder(spark, data_dir))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names for the same entity and list group, which make a merge ambiguous."""
    return lists.merge_key_conflicts(read_table(spark, data_dir, "list_entries"))


def entity_ref_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that the merge cannot match because their entity reference is not a canonical integer id."""
    tables = TableFolder(spark, data_dir)
    return lists.entity_ref_mismatches(tables["list_entries"], tables["feed_names"])


def cross_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names active on both the main and ownership lists, which cause duplicate alerts."""
    return lists.cross_list_overlap(read_table(spark, data_dir, "list_entries"))


def audit_stamp_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose audit columns are inconsistent with their deletion state, each other or the time zone."""
    return lists.audit_stamp_faults(read_table(spark, data_dir, "list_entries"))


def entry_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused id ranges in each list."""
    return lists.entry_id_gaps(read_table(spark, data_dir, "list_entries"))


def list_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly size of each list group from creation and deletion timestamps."""
    return lists.size_by_month(read_table(spark, data_dir, "list_entries"))

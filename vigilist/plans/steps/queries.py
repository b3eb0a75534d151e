"""Queries that run each pipeline step against the full tables in a data directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from vigilist.functions import dates, text
from vigilist.functions.flags import is_live, has_any_bit
from vigilist.functions.text import normalize_text
from vigilist.operators import grouping, joins, merge, sequences
from vigilist.plans.screening import links, search
from vigilist.plans.screening.queries import HITS_SINCE
from vigilist.plans.sync import candidates, details, merging, nightly, staging
from vigilist.plans.sync.trial import TRIAL_JOB, prepare_main_trial
from vigilist.sources.settings import Settings, read_settings
from vigilist.sources.tables import TableFolder, read_table, read_tables
from vigilist.sources.watchlists import (
    MAIN,
    OWNERSHIP,
    Watchlist,
    in_groups,
    with_entry_keys,
)

_DATE_PARTS = ("year_part", "month_part", "day_part")


def _load_settings(spark: SparkSession, data_dir: str) -> Settings:
    return read_settings(read_table(spark, data_dir, "sync_settings"))


def _load_entries(
    spark: SparkSession, data_dir: str, watchlist: Watchlist
) -> DataFrame:
    return watchlist.entries_in(read_table(spark, data_dir, "list_entries"))


def _load_main_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    mask = _load_settings(spark, data_dir).strength_mask
    return candidates.main_candidates(read_table(spark, data_dir, "feed_names"), mask)


def _compare_main_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merging.compare_snapshot(
        _load_main_candidates(spark, data_dir),
        _load_entries(spark, data_dir, MAIN),
        MAIN.feed_group,
    )


def _build_main_merge(spark: SparkSession, data_dir: str) -> merge.MergeResult:
    snapshot = details.build_main_snapshot(
        TableFolder(spark, data_dir), _load_settings(spark, data_dir)
    )
    return merging.merge_main(
        snapshot,
        _load_entries(spark, data_dir, MAIN),
        [MAIN.feed_group],
        TRIAL_JOB.stamp,
    )


def _entries_after(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    return (
        _build_main_merge(spark, data_dir)
        .next_state()
        .filter(col("action") == action)
        .select(*MAIN.entry_schema)
    )


def _select_date_parts_with(
    spark: SparkSession, data_dir: str, derived_column: Column
) -> DataFrame:
    return read_table(spark, data_dir, "feed_dates").select(
        "row_id", *_DATE_PARTS, derived_column
    )


# Reads and writes


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all name rows in the feed."""
    return read_table(spark, data_dir, "feed_names").select(
        "entity_id", "name", "version"
    )


def config_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count name rows by strength, alongside the configured strength mask and identifier code."""
    settings = _load_settings(spark, data_dir)
    names_by_strength = read_table(spark, data_dir, "feed_names").groupBy(
        "strength_bits"
    )
    return names_by_strength.agg(
        count("*").alias("name_rows"),
        lit(settings.strength_mask).cast("bigint").alias("strength_mask"),
        has_any_bit("strength_bits", settings.strength_mask).alias("selected"),
        lit(settings.id_code).cast("string").alias("id_code"),
    )


def typed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the main snapshot schema on valid name rows, leaving the detail columns null."""
    valid_names = read_table(spark, data_dir, "feed_names").filter(
        staging.is_valid_name()
    )
    return staging.enforce_schema(valid_names, staging.MAIN_SNAPSHOT_SCHEMA)


def scoped_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync one group and return the stored main list, flagging the entries that were rewritten."""
    tables, settings, store = prepare_main_trial(spark, data_dir)
    store.adopt(store.entries(), TRIAL_JOB.stamp.at_utc)
    run = store.run(nightly.sync_main_list(tables, settings, store, TRIAL_JOB))
    return store.entries().withColumn(
        "rewritten", input_file_name().contains(run.folder)
    )


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync groups 1 and 2 in separate runs and return the main audit log that both appended to."""
    tables, settings, store = prepare_main_trial(spark, data_dir)
    for group_id in (1, 2):
        nightly.sync_main_list(
            tables, settings, store, replace(TRIAL_JOB, main_groups=[group_id])
        )
    return store.log().select(
        "group_id", "entity_ref", "name", "action_code", "action_at"
    )


# Projections and filters


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map feed addresses to watchlist column names and flag them as feed-sourced."""
    entry_flag = lit(merging.FROM_FEED).alias("entry_flag")
    addresses = read_table(spark, data_dir, "feed_addresses")
    return addresses.select(
        "entity_id", "address", col("city").alias("state"), "country", entry_flag
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted birth dates."""
    return read_table(spark, data_dir, "feed_dates").filter(
        is_live() & details.is_birth_date()
    )


def filter_bit_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name rows that the feed flags as eligible for screening."""
    return read_table(spark, data_dir, "feed_names").filter(
        has_any_bit("name_bits", candidates.SCREENING_ELIGIBLE_BIT)
    )


def filter_mask_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name rows whose strength bits overlap the configured mask."""
    mask = _load_settings(spark, data_dir).strength_mask
    return read_table(spark, data_dir, "feed_names").filter(
        has_any_bit("strength_bits", mask)
    )


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity rows whose status is neither inactive nor null."""
    return read_table(spark, data_dir, "feed_entities").filter(
        candidates.is_current_entity()
    )


def filter_exclude_keep_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out original-script aliases, keeping rows with a null subtype."""
    return read_table(spark, data_dir, "feed_aliases").filter(
        ~candidates.is_original_script()
    )


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted category rows with an ownership or control label."""
    is_ownership = candidates.is_in_category(candidates.OWNERSHIP_CATEGORIES)
    return read_table(spark, data_dir, "feed_categories").filter(is_ownership)


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of messages created since the start of the investigation period."""
    return (
        read_table(spark, data_dir, "messages")
        .filter(search.is_since(HITS_SINCE))
        .select(*links.MESSAGE_HEADER_COLUMNS)
    )


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of messages whose reference identifies them as credit transfers."""
    is_credit_transfer = text.contains_any("client_ref", [search.CREDIT_TRANSFER])
    return (
        read_table(spark, data_dir, "messages")
        .filter(is_credit_transfer)
        .select(*links.MESSAGE_HEADER_COLUMNS)
    )


def filter_contains_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per message whose payload contains any clearing note."""
    has_note = text.contains_any("payload", search.CLEARING_NOTES)
    return (
        read_table(spark, data_dir, "messages")
        .filter(has_note)
        .select(*links.MESSAGE_HEADER_COLUMNS)
    )


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates with a null month or day, which the watchlist stores as a year only."""
    return read_table(spark, data_dir, "feed_dates").filter(
        isnull("month_part") | isnull("day_part")
    )


# Joins


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current entity's name rows to its distinct ownership categories."""
    categories = (
        filter_in(spark, data_dir)
        .select("entity_id", normalize_text("category").alias("category_key"))
        .distinct()
    )
    current_categories = categories.join(
        filter_not_equal(spark, data_dir).select("entity_id").distinct(), "entity_id"
    )
    return joins.skew_join(
        table_scan(spark, data_dir), current_categories, ["entity_id"]
    )


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join name rows to their distinct alias subtypes on ``(entity_id, alt_id)``."""
    names, aliases = read_tables(spark, data_dir, "feed_names", "feed_aliases")
    join_keys = ["entity_id", "alt_id"]
    return joins.skew_join(
        names.select(*join_keys, "name", "version"),
        aliases.distinct(),
        join_keys,
        "left",
    )


def semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted addresses of entities that have a main list candidate."""
    addresses = read_table(spark, data_dir, "feed_addresses").filter(is_live())
    return joins.having_partner(
        addresses, _load_main_candidates(spark, data_dir), ["entity_id"]
    ).select(*addresses.columns)


def enrich_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each entity row with the entity's first address, identifier and birth date, if available."""
    tables = TableFolder(spark, data_dir)
    profiles = details.build_entity_profiles(
        tables, _load_settings(spark, data_dir).id_code
    ).drop("gender")
    return joins.skew_join(
        tables["feed_entities"].select("entity_id", "status"),
        profiles,
        ["entity_id"],
        "left",
    )


def lookup_existing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the id of each ownership candidate's active entry, if one exists."""
    names = candidates.ownership_candidates(TableFolder(spark, data_dir))
    return details.with_existing_ids(
        names, _load_entries(spark, data_dir, OWNERSHIP), OWNERSHIP.feed_group
    )


def left_join_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join messages to hits on either join key and return the keys from both sides."""
    messages, hits = read_tables(spark, data_dir, "messages", "screening_hits")
    messages = links.with_message_join_key(messages.select("message_id", "client_ref"))
    hits = links.with_hit_join_key(hits)
    joined = joins.join_on_any_key(
        messages, hits, links.JOIN_KEY_PAIRS, keep_unmatched=True
    )
    return joined.select("message_id", "client_ref", "origin_id", "txn_ref", "rule_id")


def reconcile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile main candidates with the feed group's entries, labeling each row as in the feed, the list or both."""
    side = (
        when(isnull("incoming"), "list")
        .when(isnull("entry_id"), "feed")
        .otherwise("both")
    )
    return _compare_main_candidates(spark, data_dir).select(
        "ref_key", "name_key", "entry_id", side.alias("found_in")
    )


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main candidates with no entry in the feed group, and that group's entries with no candidate."""
    join_keys = ["ref_key", "name_key"]
    feed = merging.with_feed_keys(_load_main_candidates(spark, data_dir))
    entries = with_entry_keys(
        _load_entries(spark, data_dir, MAIN).filter(in_groups([MAIN.feed_group]))
    )
    only_in_feed = joins.lacking_partner(feed, entries, join_keys).withColumn(
        "side", lit("feed")
    )
    only_in_list = joins.lacking_partner(entries, feed, join_keys).withColumn(
        "side", lit("list")
    )
    return joins.union_all([only_in_feed, only_in_list]).select(
        "side", *join_keys, "entry_id"
    )


# Aggregation, deduplication and id assignment


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid names per entity, keeping the latest version regardless of bit flags."""
    return candidates.get_latest_names(
        read_table(spark, data_dir, "feed_names").filter(staging.is_valid_name())
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's maximum id across all groups and states. New ids start after this value."""
    return (
        read_table(spark, data_dir, "list_entries")
        .groupBy("list_name")
        .agg(F.max("entry_id").alias("highest_id"))
    )


def string_rollup(spark: SparkSession, data_dir: str, width: int = 4000) -> DataFrame:
    """Concatenate each entity's reference titles, splitting long results into numbered chunks."""
    return grouping.string_rollup(
        read_table(spark, data_dir, "feed_references"), "entity_id", "list_ref", width
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted address with the lowest row id for each entity."""
    addresses = read_table(spark, data_dir, "feed_addresses").filter(
        is_live() & isnotnull("entity_id")
    )
    return grouping.first_row_per_key(addresses, ["entity_id"], ["row_id"]).select(
        *addresses.columns
    )


def one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gender code per non-deleted entity, even if its rows conflict."""
    rows_by_entity = (
        read_table(spark, data_dir, "feed_entities")
        .filter(is_live())
        .groupBy("entity_id")
    )
    return rows_by_entity.agg(details.aggregate_gender_code().alias("gender"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ownership candidate its active entry's id, or the next available id if it has none."""
    max_id = sequences.highest_id(_load_entries(spark, data_dir, OWNERSHIP), "entry_id")
    names = lookup_existing_id(spark, data_dir).withColumnRenamed(
        "existing_id", "entry_id"
    )
    return sequences.assign_ids(
        names, "entry_id", max_id, ["entity_id", normalize_text("name")]
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all message headers, newest first, with null timestamps last."""
    headers = read_table(spark, data_dir, "messages").select(
        *links.MESSAGE_HEADER_COLUMNS
    )
    return headers.orderBy(desc("created_at"), "message_id")


def top_n(spark: SparkSession, data_dir: str, row_count: int = 100) -> DataFrame:
    """Return the headers of the latest ``row_count`` messages."""
    return sort_rows(spark, data_dir).limit(row_count)


# Conversions


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address's city to the watchlist ``state`` column, replacing null with an empty string."""
    return read_table(spark, data_dir, "feed_addresses").select(
        "row_id", coalesce("city", lit("")).alias("state")
    )


def presence_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the configured code to each identifier whose type is not blank."""
    code = text.code_if_not_blank("id_type", _load_settings(spark, data_dir).id_code)
    return read_table(spark, data_dir, "feed_identifiers").select(
        "row_id", "id_type", code.alias("id_code")
    )


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity row's gender to 'M', 'F' or null."""
    code = text.map_values("gender", details.GENDER_CODES)
    return read_table(spark, data_dir, "feed_entities").select(
        "entity_id", "gender", code.alias("gender_code")
    )


def truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each address's city and country to the watchlist column width."""
    truncated_columns = [
        text.truncate_to_width(column, staging.PLACE_WIDTH).alias(column)
        for column in ("city", "country")
    ]
    return read_table(spark, data_dir, "feed_addresses").select(
        "row_id", *truncated_columns
    )


def concat_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each date's parts into a string, returning null if any part is null."""
    space = lit(" ")
    return _select_date_parts_with(
        spark,
        data_dir,
        concat("year_part", space, "month_part", space, "day_part").alias("spelt"),
    )


def parse_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year, month and day parts into a date, returning null if they do not form one."""
    return _select_date_parts_with(
        spark, data_dir, dates.parse_date_parts(*_DATE_PARTS).alias("parsed")
    )


def format_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each entry's creation date as yyyyMMdd for comparison with its version."""
    created_on = dates.format_date_key(dates.truncate_to_day("created_at_utc")).alias(
        "created_on"
    )
    return read_table(spark, data_dir, "list_entries").select(
        "list_name", "entry_id", "version", created_on
    )


def partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's parts alongside the formatted value that a watchlist would store."""
    return _select_date_parts_with(
        spark, data_dir, dates.format_partial_date().alias("date_key")
    )


def cast_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``entity_ref`` as the integer used by the id lookup, then cast it to the string the merge would write."""
    entity_id = text.parse_integer("entity_ref")
    return read_table(spark, data_dir, "list_entries").select(
        "list_name",
        "entry_id",
        "entity_ref",
        entity_id.alias("entity_id"),
        entity_id.cast("string").alias("plain_ref"),
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the length of each reference title, excluding trailing spaces."""
    return read_table(spark, data_dir, "feed_references").withColumn(
        "characters", text.trimmed_length("list_ref")
    )


def drop_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the message type prefix from each client reference, if present."""
    prefix = f"{search.CREDIT_TRANSFER}-"
    reference = col("client_ref")
    stripped = when(
        lower(reference).startswith(prefix), text.drop_leading(reference, len(prefix))
    )
    return read_table(spark, data_dir, "messages").select(
        "message_id", stripped.otherwise(reference).alias("own_ref")
    )


def run_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's local and UTC timestamps for each entry, and the time since the entry's last update."""
    stamp = TRIAL_JOB.stamp
    return read_table(spark, data_dir, "list_entries").select(
        "list_name",
        "entry_id",
        stamp.local().alias("run_at"),
        stamp.utc().alias("run_at_utc"),
        dates.micros_between("updated_at_utc", stamp.utc()).alias("unchanged_us"),
    )


# Merges and change data capture


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feed group after the merge, with the action applied to each entry."""
    return (
        _build_main_merge(spark, data_dir)
        .next_state()
        .select(*MAIN.entry_schema, "action")
    )


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main list entries inserted by the merge."""
    return _entries_after(spark, data_dir, merge.INSERT)


def merge_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-merge state of main list entries that the merge soft-deletes."""
    return _entries_after(spark, data_dir, merge.SOFT_DELETE)


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-merge state of main list entries updated to a different version."""
    return _entries_after(spark, data_dir, merge.UPDATE)


def merge_reactivate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-merge state of deleted main list entries reactivated with their original ids."""
    return _entries_after(spark, data_dir, merge.REACTIVATE)


def change_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge's change log: the after image for inserts and the before image for all other changes."""
    return (
        _build_main_merge(spark, data_dir)
        .change_log()
        .select(*MAIN.entry_schema, "action")
    )


def action_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to the main feed group by action and audit log action code."""
    changes = _compare_main_candidates(spark, data_dir).filter(isnotnull("action"))
    return changes.groupBy("action", merge.action_code().alias("action_code")).agg(
        count("*").alias("changes")
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's reference titles in ownership list format, replaced by a notice if too long."""
    titles = details.aggregate_reference_titles(
        read_table(spark, data_dir, "feed_references")
    )
    return titles.select(
        "entity_id",
        "refs",
        (col("full_length") >= staging.ADDRESS_WIDTH).alias("replaced"),
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys among eligible name rows. These are why the sync deduplicates before merging."""
    mask = _load_settings(spark, data_dir).strength_mask
    eligible_names = read_table(spark, data_dir, "feed_names").filter(
        candidates.is_eligible(mask)
    )
    return grouping.find_duplicate_keys(
        merging.with_feed_keys(eligible_names), ["ref_key", "name_key"]
    )

"""Data quality checks for assessing a feed snapshot before it is synced."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from vigilist.functions.dates import format_partial_date
from vigilist.functions.flags import is_live
from vigilist.functions.text import normalize_text, is_blank, is_one_of
from vigilist.operators.joins import add_match_flag, skew_join, union_all
from vigilist.operators.sequences import with_successors
from vigilist.plans.sync.candidates import (
    is_current_entity,
    is_in_category,
    get_original_script_aliases,
)
from vigilist.plans.sync.details import is_birth_date
from vigilist.plans.sync.staging import is_valid_name
from vigilist.sources.schemas import FEED_TABLES, SCHEMAS
from vigilist.sources.tables import Tables


def name_version_history(names: DataFrame) -> DataFrame:
    """Return one row per entity, name and version, with its sequence number, next version and delivery count."""
    versions = (
        names.dropna(subset=["entity_id", "name", "version"])
        .groupBy("entity_id", normalize_text("name").alias("name_key"), "version")
        .agg(count("*").alias("deliveries"))
    )
    history = with_successors(versions, ["entity_id", "name_key"], "version")
    return history.withColumnsRenamed(
        {"place": "version_no", "successor": "next_version"}
    ).select(
        "entity_id", "name_key", "version", "version_no", "next_version", "deliveries"
    )


def orphan_rows(tables: Tables) -> DataFrame:
    """Count rows whose entity id is null or missing from ``feed_entities``, per child table and entity id."""
    child_tables = [table for table in FEED_TABLES if table != "feed_entities"]
    entity_refs = union_all(
        tables[table].select(lit(table).alias("source_table"), "entity_id")
        for table in child_tables
    )
    return (
        entity_refs.groupBy("source_table", "entity_id")
        .agg(count("*").alias("orphan_rows"))
        .join(
            tables["feed_entities"].select("entity_id").distinct(),
            "entity_id",
            "left_anti",
        )
        .select("source_table", "entity_id", "orphan_rows")
    )


def _unpivot_text_columns(
    df: DataFrame, table: str, is_placeholder: bool = False
) -> DataFrame:
    """Unpivot the string columns into one row per input row and column."""
    columns = [
        column for column, data_type in SCHEMAS[table].items() if data_type == "string"
    ]
    values = {
        column: lit(None).cast("string") if is_placeholder else col(column)
        for column in columns
    }
    structs = [
        struct(lit(column).alias("column_name"), value.alias("value"))
        for column, value in values.items()
    ]
    weight = lit(0 if is_placeholder else 1)
    return df.select(
        lit(table).alias("source_table"),
        inline(array(*structs)),
        weight.alias("weight"),
    )


def column_profile(tables: Tables) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length of each feed string column."""
    single_row = tables[FEED_TABLES[0]].sparkSession.range(1, numPartitions=1)
    unpivoted = [_unpivot_text_columns(tables[table], table) for table in FEED_TABLES]
    # Zero-weight placeholder rows keep the columns of empty tables in the report.
    placeholders = [
        _unpivot_text_columns(single_row, table, is_placeholder=True)
        for table in FEED_TABLES
    ]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        union_all([*unpivoted, *placeholders])
        .groupBy("source_table", "column_name", normalize_text("value").alias("folded"))
        .agg(F.sum("weight").alias("rows"), F.max(length("value")).alias("length"))
        .groupBy("source_table", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(isnull("folded")).alias("null_count"),
            count_rows_where(col("folded") == "").alias("blank_count"),
            count("folded").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def category_near_misses(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Find categories that differ from a label only in non-letter characters, and count the excluded entities."""
    labels_by_key = {re.sub("[^a-z]", "", label.lower()): label for label in labels}
    label_map = map_from_arrays(
        lit(list(labels_by_key)), lit(list(labels_by_key.values()))
    )
    intended_label = try_element_at(
        label_map, regexp_replace("category_key", "[^a-z]", "")
    )

    live_categories = categories.filter(is_live() & isnotnull("entity_id"))
    is_accepted = is_one_of("category", *labels)
    near_misses = (
        live_categories.filter(~is_accepted)
        .select("entity_id", normalize_text("category").alias("category_key"))
        .filter(intended_label.isNotNull())
        .groupBy("entity_id", "category_key")
        .count()
    )
    return (
        add_match_flag(
            near_misses,
            live_categories.filter(is_accepted),
            ["entity_id"],
            "accepted_anyway",
        )
        .groupBy("category_key", intended_label.alias("intended"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("entities"),
            count_if(~col("accepted_anyway")).alias("entities_lost"),
        )
    )


def ownership_exclusion_funnel(tables: Tables, categories: Sequence[str]) -> DataFrame:
    """Count name rows and their entities by the first rule that excludes them from the ownership list."""
    entity_status = (
        tables["feed_entities"]
        .groupBy("entity_id")
        .agg(bool_or(is_current_entity()).alias("current"))
    )
    category_counts = (
        tables["feed_categories"]
        .filter(is_in_category(categories))
        .groupBy("entity_id")
        .count()
    )
    entity_outcome = (
        when(~col("current").eqNullSafe(True), "inactive")
        .when(isnull("count"), "no_category")
        .otherwise("kept")
    )
    entities = entity_status.join(category_counts, "entity_id", "left").select(
        "entity_id", entity_outcome.alias("of_entity")
    )

    names = (
        tables["feed_names"]
        .groupBy("entity_id", "alt_id", is_valid_name().alias("valid"))
        .count()
    )
    names = add_match_flag(
        names,
        get_original_script_aliases(tables["feed_aliases"]),
        ["entity_id", "alt_id"],
        "in_script",
    )
    outcome = (
        when(~col("valid"), "invalid")
        .when(isnull("of_entity"), "no_entity")
        .when((col("of_entity") == "kept") & col("in_script"), "script_alias")
        .otherwise(col("of_entity"))
    )
    return (
        skew_join(names, entities, ["entity_id"], "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("name_rows"),
            count_distinct("entity_id").alias("entities"),
        )
    )


def retired_candidates(candidates: DataFrame, entities: DataFrame) -> DataFrame:
    """Find entities that have candidates but are missing, deleted or inactive in the feed."""
    is_inactive = coalesce(is_one_of("status", "Inactive"), lit(False))
    status_counts = entities.groupBy("entity_id").agg(
        count_if(is_live()).alias("live_rows"),
        count_if(is_live() & is_inactive).alias("inactive_rows"),
    )
    reason = (
        when(isnull("live_rows"), "missing")
        .when(col("live_rows") == 0, "deleted")
        .when(col("live_rows") == col("inactive_rows"), "inactive")
    )
    return (
        candidates.groupBy("entity_id")
        .agg(count("*").alias("names"), F.max("version").alias("latest_version"))
        .join(status_counts, "entity_id", "left")
        .select("entity_id", reason.alias("reason"), "names", "latest_version")
        .filter(isnotnull("reason"))
    )


def conflicting_details(tables: Tables) -> DataFrame:
    """Return distinct value counts for entities with multiple addresses, countries, identifiers or birth dates."""
    sources = {
        "addresses": (tables["feed_addresses"], col("address")),
        "countries": (tables["feed_addresses"], col("country")),
        "id_numbers": (tables["feed_identifiers"], col("id_number")),
        "birth_dates": (
            tables["feed_dates"].filter(is_birth_date()),
            format_partial_date(),
        ),
    }
    values = union_all(
        df.filter(is_live()).select(
            "entity_id", lit(kind).alias("kind"), normalize_text(value).alias("value")
        )
        for kind, (df, value) in sources.items()
    )
    return (
        values.filter(isnotnull("entity_id"))
        .distinct()
        .groupBy("entity_id")
        .agg(
            *[
                count_if((col("kind") == kind) & ~is_blank("value")).alias(kind)
                for kind in sources
            ]
        )
        .filter(greatest(*sources) > 1)
    )

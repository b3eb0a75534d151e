"""Validate feed values against the list column constraints and quarantine rows that violate them."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from vigilist.functions.dates import DATE_KEY_WIDTH
from vigilist.functions.text import any_of, trimmed_length
from vigilist.operators.joins import union_all
from vigilist.sources.settings import ID_CODE_WIDTH
from vigilist.sources.tables import Tables

logger = logging.getLogger(__name__)

# Widths of the list columns, in characters.
NAME_WIDTH = 350
VERSION_WIDTH = 8
ADDRESS_WIDTH = 400
PLACE_WIDTH = 100
ID_NUMBER_WIDTH = 44

# 'missing' and 'too_long' values are excluded from the list; 'cut' values are truncated to fit.
MISSING = "missing"
TOO_LONG = "too_long"
CUT = "cut"

REPORT_COLUMNS = (
    "source_table",
    "row_id",
    "entity_id",
    "column_name",
    "problem",
    "value_length",
)


class StagingError(ValueError):
    """Raised in strict mode when the feed contains values that cannot be loaded into a list."""


@dataclass(frozen=True)
class ColumnConstraint:
    """A maximum-length constraint on a column, or a not-null constraint if ``width`` is None."""

    table: str
    column: str
    problem: str
    width: int | None = None

    def is_broken(self) -> Column:
        if self.width is None:
            return isnull(self.column)
        return isnotnull(self.column) & (F.length(self.column) > self.width)

    def finding(self) -> Column:
        length = lit(None).cast("int") if self.width is None else F.length(self.column)
        fields = {
            "column_name": lit(self.column),
            "problem": lit(self.problem),
            "value_length": length,
        }
        return when(
            self.is_broken(),
            struct(*[value.alias(name) for name, value in fields.items()]),
        )


NAME_CONSTRAINTS = (
    ColumnConstraint("feed_names", "entity_id", MISSING),
    ColumnConstraint("feed_names", "name", MISSING),
    ColumnConstraint("feed_names", "version", MISSING),
    ColumnConstraint("feed_names", "name", TOO_LONG, NAME_WIDTH),
    ColumnConstraint("feed_names", "version", TOO_LONG, VERSION_WIDTH),
)
ALL_CONSTRAINTS = (
    *NAME_CONSTRAINTS,
    ColumnConstraint("feed_addresses", "address", TOO_LONG, ADDRESS_WIDTH),
    ColumnConstraint("feed_addresses", "city", CUT, PLACE_WIDTH),
    ColumnConstraint("feed_addresses", "country", CUT, PLACE_WIDTH),
    ColumnConstraint("feed_identifiers", "id_number", CUT, ID_NUMBER_WIDTH),
    ColumnConstraint("feed_dates", "year_part", TOO_LONG, DATE_KEY_WIDTH),
)


def get_constrained_tables(limits: Iterable[ColumnConstraint]) -> list[str]:
    return list(dict.fromkeys(constraint.table for constraint in limits))


def is_valid_name() -> Column:
    """Return whether a ``feed_names`` row satisfies every constraint. The result is never null."""
    return ~any_of(constraint.is_broken() for constraint in NAME_CONSTRAINTS)


def find_violations(
    tables: Tables, limits: tuple[ColumnConstraint, ...] = ALL_CONSTRAINTS
) -> DataFrame:
    """Return one row per feed row and violated constraint, with the violation details and the full source row."""
    violation_dfs = []
    for table in get_constrained_tables(limits):
        table_constraints = [
            constraint for constraint in limits if constraint.table == table
        ]
        invalid_rows = tables[table].filter(
            any_of(constraint.is_broken() for constraint in table_constraints)
        )
        violation_details = inline(
            array(*[constraint.finding() for constraint in table_constraints])
        )
        violation_dfs.append(
            invalid_rows.select(
                lit(table).alias("source_table"), violation_details, "*"
            )
        )
    return union_all(violation_dfs).filter(isnotnull("problem"))


def quarantine(violations: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the violations to a new directory, log their counts, and return the written rows.

    In strict mode, raise ``StagingError`` after the write if any value is missing or too long.
    """
    violations.write.parquet(path)
    quarantined = violations.sparkSession.read.schema(violations.schema).parquet(path)
    count_exprs = [
        count_if(col("problem") == problem).alias(problem)
        for problem in (MISSING, TOO_LONG, CUT)
    ]
    counts = quarantined.agg(*count_exprs).first()
    message = f"{counts[MISSING]} missing, {counts[TOO_LONG]} too long and {counts[CUT]} cut feed values are in {path}"
    if strict and (counts[MISSING] or counts[TOO_LONG]):
        raise StagingError(message)
    logger.log(logging.WARNING if any(counts) else logging.INFO, message)
    return quarantined


@dataclass(frozen=True)
class StagedColumn:
    """A column definition for ``enforce_schema``."""

    name: str
    data_type: str = "string"
    width: int | None = None
    required: bool = False


# Schemas that snapshots must conform to before they are merged.
_BASE_SNAPSHOT_SCHEMA = (
    StagedColumn("entity_id", "bigint", required=True),
    StagedColumn("name", width=NAME_WIDTH, required=True),
    StagedColumn("version", width=VERSION_WIDTH, required=True),
    StagedColumn("address", width=ADDRESS_WIDTH),
)
MAIN_SNAPSHOT_SCHEMA = (
    *_BASE_SNAPSHOT_SCHEMA,
    StagedColumn("city", width=PLACE_WIDTH),
    StagedColumn("country", width=PLACE_WIDTH),
    StagedColumn("id_type", width=ID_CODE_WIDTH),
    StagedColumn("id_number", width=ID_NUMBER_WIDTH),
    StagedColumn("dob", width=DATE_KEY_WIDTH),
    StagedColumn("gender"),
)
OWNERSHIP_SNAPSHOT_SCHEMA = (
    *_BASE_SNAPSHOT_SCHEMA,
    StagedColumn("entry_id", "bigint", required=True),
)


def enforce_schema(df: DataFrame, schema: Iterable[StagedColumn]) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with null.

    Evaluating the result fails if a required column is null or a string exceeds its column width,
    ignoring trailing spaces. This protects the lists from invalid snapshots built elsewhere.
    """
    input_columns = set(df.columns)
    output_columns = []
    for column in schema:
        value = (col(column.name) if column.name in input_columns else lit(None)).cast(
            column.data_type
        )
        error_conditions = [value.isNull()] if column.required else []
        error_conditions += (
            [trimmed_length(value) > column.width] if column.width else []
        )
        if error_conditions:
            value = when(
                any_of(error_conditions),
                raise_error(f"{column.name} is missing or too long"),
            ).otherwise(value)
        output_columns.append(value.alias(column.name))
    return df.select(*output_columns)

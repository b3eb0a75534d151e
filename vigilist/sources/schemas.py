"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

Schema = Mapping[str, str]

_FEED: dict[str, Schema] = {
    "feed_names": {
        "entity_id": "bigint",
        "alt_id": "bigint",
        "name": "string",
        "version": "string",
        "name_bits": "int",
        "strength_bits": "int",
    },
    "feed_entities": {
        "entity_id": "bigint",
        "gender": "string",
        "status": "string",
        "deleted": "int",
    },
    "feed_aliases": {"entity_id": "bigint", "alt_id": "bigint", "subtype": "string"},
    "feed_addresses": {
        "row_id": "bigint",
        "entity_id": "bigint",
        "address": "string",
        "city": "string",
        "country": "string",
        "deleted": "int",
    },
    "feed_identifiers": {
        "row_id": "bigint",
        "entity_id": "bigint",
        "id_type": "string",
        "id_number": "string",
        "deleted": "int",
    },
    "feed_dates": {
        "row_id": "bigint",
        "entity_id": "bigint",
        "date_type": "string",
        "year_part": "string",
        "month_part": "string",
        "day_part": "string",
        "deleted": "int",
    },
    "feed_categories": {"entity_id": "bigint", "category": "string", "deleted": "int"},
    "feed_references": {"entity_id": "bigint", "list_ref": "string"},
}

FEED_TABLES = tuple(_FEED)

SCHEMAS: dict[str, Schema] = {
    **_FEED,
    "list_entries": {
        "entry_id": "bigint",
        "list_name": "string",
        "name": "string",
        "entity_ref": "string",
        "group_id": "bigint",
        "version": "string",
        "del_flag": "string",
        "address": "string",
        "state": "string",
        "country": "string",
        "id_type": "string",
        "id_number": "string",
        "id_other": "string",
        "dob": "string",
        "gender": "string",
        "tax_id": "string",
        "tax_id_code": "string",
        "issued_by": "string",
        "source": "string",
        "entry_flag": "string",
        "created_by": "string",
        "created_at": "timestamp_ntz",
        "created_at_utc": "timestamp_ntz",
        "updated_at_utc": "timestamp_ntz",
        "approved_by": "string",
        "approved_at": "timestamp_ntz",
        "approved_at_utc": "timestamp_ntz",
        "deleted_by": "string",
        "deleted_at": "timestamp_ntz",
        "deleted_at_utc": "timestamp_ntz",
        "del_approved_by": "string",
        "del_approved_at": "timestamp_ntz",
        "del_approved_at_utc": "timestamp_ntz",
    },
    "messages": {
        "message_id": "bigint",
        "client_ref": "string",
        "channel": "string",
        "created_at": "timestamp_ntz",
        "payload": "string",
    },
    "screening_hits": {
        "txn_ref": "string",
        "origin_id": "bigint",
        "hit_result": "string",
        "detected_name": "string",
        "rule_id": "bigint",
        "rule_name": "string",
        "manual_action": "string",
        "screened_at": "timestamp_ntz",
    },
    "sync_settings": {
        "module": "string",
        "setting_key": "string",
        "setting_value": "string",
    },
}

_NOT_IN_MAIN_LOG = ("list_name", "tax_id", "tax_id_code", "issued_by", "source")

SCHEMAS["main_log_archive"] = {
    **{
        column: dtype
        for column, dtype in SCHEMAS["list_entries"].items()
        if column not in _NOT_IN_MAIN_LOG
    },
    "action_code": "string",
    "action_at": "timestamp_ntz",
}

# Types that databases commonly use for flags and ids, keyed by the declared type they widen to losslessly.
_NARROWER_TYPES = {
    "int": ("boolean", "tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in schema.items())


def require_declared_columns(
    table: str, actual_schema: StructType, allow_widening: bool = False
) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    compatible_types = _NARROWER_TYPES if allow_widening else {}
    errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column)
        not in (expected_type, *compatible_types.get(expected_type, ()))
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")

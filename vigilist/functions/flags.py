"""Predicates for bitmasks and for the soft-delete flags of feed rows and list entries."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from vigilist.functions.text import ColumnOrName, as_column, is_one_of


def has_any_bit(bits: ColumnOrName, mask: Column | int) -> Column:
    """Check whether any bit in ``mask`` is set. Returns null if ``bits`` is null."""
    return as_column(bits).bitwiseAND(mask) != 0


def is_live() -> Column:
    """Match feed rows whose ``deleted`` flag is 0. Rows with a null flag are not live."""
    return col("deleted") == 0


def is_active() -> Column:
    """Match list entries flagged 'N'. Entries with an unknown or null flag are neither active nor deleted."""
    return is_one_of("del_flag", "N")


def is_deleted() -> Column:
    """Match list entries flagged 'Y'."""
    return is_one_of("del_flag", "Y")

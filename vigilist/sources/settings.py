"""Settings for the main sync, read from the ``sync_settings`` table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from vigilist.functions.text import truncate_to_width, is_one_of, parse_integer

ID_CODE_WIDTH = 2


class SettingsError(ValueError):
    """The strength mask is missing, ambiguous or not an integer."""


@dataclass(frozen=True)
class Settings:
    """``strength_mask`` selects the name strengths to include; ``id_code`` tags identifiers from the feed."""

    strength_mask: int
    id_code: str | None


def read_settings(settings_df: DataFrame) -> Settings:
    """Read both settings in one pass.

    Raises ``SettingsError`` if there is no valid mask, because no name would qualify and the sync
    would soft-delete the whole group. The identifier code is optional.
    """
    is_mask = (col("module") == "feed") & (col("setting_key") == "strength_mask")
    is_other_id_method = is_one_of("module", "id_method") & is_one_of(
        "setting_value", "Y"
    )
    mask = when(is_mask, parse_integer("setting_value"))
    summary = settings_df.agg(
        F.min(mask).alias("lowest"),
        F.max(mask).alias("highest"),
        count_if(is_mask & mask.isNull()).alias("unreadable"),
        truncate_to_width(
            F.min(when(is_other_id_method, col("setting_key"))), ID_CODE_WIDTH
        ).alias("id_code"),
    ).first()
    if summary.lowest is None or summary.unreadable:
        raise SettingsError("setting feed/strength_mask is missing or not an integer")
    if summary.lowest != summary.highest:
        raise SettingsError(
            f"setting feed/strength_mask is both {summary.lowest} and {summary.highest}"
        )
    return Settings(summary.lowest, summary.id_code)

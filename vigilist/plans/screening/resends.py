"""Detection of duplicate messages resent under a new id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, sha2, unhex

from vigilist.functions.dates import micros_between
from vigilist.functions.text import normalize_text
from vigilist.operators.grouping import find_duplicate_keys
from vigilist.operators.joins import skew_join
from vigilist.operators.sequences import running_total
from vigilist.sources.scratch import pin


def resent_messages(messages: DataFrame) -> DataFrame:
    """Find messages with the same reference and payload as a lower-id message, and number them per original.

    Payloads are compared by the SHA-256 digest of their full text, so they are read once and never shuffled.
    """
    dedup_keys = ["ref_key", "digest"]
    digests = pin(
        messages.filter(isnotnull("client_ref") & (col("payload") != "")).select(
            "message_id",
            "created_at",
            normalize_text("client_ref").alias("ref_key"),
            unhex(sha2("payload", 256)).alias("digest"),
        )
    )
    originals = find_duplicate_keys(
        digests,
        dedup_keys,
        F.min("message_id").alias("original_id"),
        min_by("created_at", "message_id").alias("original_at"),
    )
    duplicates = (
        skew_join(digests, originals, dedup_keys)
        .filter(col("message_id") != col("original_id"))
        .select(
            "message_id",
            "original_id",
            micros_between("original_at", "created_at").alias("delay_us"),
        )
    )
    numbered = running_total(
        duplicates, "original_id", ["message_id"], lit(1), "copy_no"
    )
    return numbered.select(
        "message_id", "original_id", col("copy_no").cast("int"), "delay_us"
    )

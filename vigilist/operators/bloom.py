"""A runtime Bloom filter that prunes rows at scan time when a downstream join would discard them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    collect_list,
    conv,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

# These settings give a false positive rate of about 3%.
_BITS_PER_KEY, _PROBES = 8, 4
# The size of a Spark bitmap. Each task aggregates its keys into pages of this size before the shuffle.
_PAGE_BITS = 32_768


def _bit_positions(key: str, num_pages: int) -> tuple[Column, Column, list[Column]]:
    """Return a key's page, word index and bit positions. All bits share one 64-bit word, so a lookup is one read."""
    key_hash = xxhash64(key)
    bits = [shiftright(key_hash, 6 * probe).bitwiseAND(63) for probe in range(_PROBES)]
    word = shiftright(key_hash, 6 * _PROBES).bitwiseAND(_PAGE_BITS // 64 - 1)
    return pmod(shiftright(key_hash, 40), lit(num_pages)), word, bits


def build_bloom_predicate(
    keys: DataFrame, key: str, expected_keys: int, max_bytes: int = 16 << 20
) -> Column:
    """Build a predicate that tests whether another table's ``key``, of the same type, might be in ``keys``.

    There are no false negatives. The filter is sized for ``expected_keys`` distinct keys, and exceeding that only
    raises the false positive rate. It is sent to every task, so if it would exceed ``max_bytes`` the predicate is
    always true.
    """
    num_pages = max(-(-expected_keys * _BITS_PER_KEY // _PAGE_BITS), 1)
    if num_pages * _PAGE_BITS > 8 * max_bytes:
        return lit(True)
    page, word, bits = _bit_positions(key, num_pages)
    set_bits = keys.select(
        page.alias("page"),
        explode(array(*[word * 64 + bit for bit in bits])).alias("bit"),
    )
    all_pages = keys.sparkSession.range(num_pages, numPartitions=1).select(
        "id", lit(None)
    )
    bitmaps = (
        set_bits.union(all_pages)
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )

    def read_word(start: Column) -> Column:
        return conv(F.hex(substr("bitmap", start, lit(8))), 16, -10).cast("bigint")

    words = transform(sequence(lit(1), lit(_PAGE_BITS // 8), lit(8)), read_word).alias(
        "words"
    )
    bitset = bitmaps.agg(
        flatten(sort_array(collect_list(struct("page", words)))["words"])
    ).scalar()
    # Bitmap bytes are indexed from the left and word bytes from the right, so XOR with 56 swaps the byte order.
    masks = [
        call_function(
            "shiftleft", lit(1).cast("bigint"), bit.bitwiseXOR(56).cast("int")
        )
        for bit in bits
    ]
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)
    return (
        bitwise_not(
            get(bitset, (page * (_PAGE_BITS // 64) + word).cast("int"))
        ).bitwiseAND(mask)
        == 0
    )

"""Small corpora for the tests. All texts here are made up, and the odd ones are broken on purpose."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import assert_same_rows
from vigilist.sources.scratch import pin

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_rank",
        "text_tag",
        "_key_hash",
        "node",
        "chunk",
        "fingerprint",
        "label",
        "first",
        "place",
        "spans",
    ),
    *(
        "leaf",
        "document",
        "rest",
        "verdict",
        "measures",
        "host",
        "line",
        "numbers",
        "vector",
        "size",
        "end",
        "a.b",
    ),
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and very long texts, and duplicate, boundary and null ids."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 60)
    return [
        *[
            (9001, None),
            (9002, None),
            (9003, ""),
            (9004, ""),
            (9005, " \n\t\r\x0b\x0c"),
            (9006, "one"),
        ],
        *[
            (9007, prose(rng, 40_000)),
            (9008, "x" * 5000),
            (9009, "日本語 😀 a b \x00 é\x1c\x85 ▁"),
        ],
        *[
            (9010, duplicate_text),
            (9010, duplicate_text),
            (9011, prose(rng, 60)),
            (9011, prose(rng, 60)),
        ],
        *[
            (None, prose(rng, 60)),
            (None, None),
            (-(2**63), prose(rng, 60)),
            (2**63 - 1, prose(rng, 60)),
        ],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each set to its own name, and materialize the result as three files."""
    return pin(
        df.select(
            "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
        ).repartition(3)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
        )
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("bigint"))
    )


def collect_and_check_columns(result: DataFrame) -> list:
    """Collect the rows, asserting that the conflicting columns are unchanged and all column names are unique."""
    rows = result.collect()
    assert set(CONFLICTING_COLUMNS) <= set(result.columns) and len(
        set(result.columns)
    ) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())

"""Turn raw documents into training tokens: quality filtering, deduplication, data mixing and tokenization.

Each stage consumes the output of the previous stage, and every stage except the last returns exactly the
``documents`` columns. Each stage documents how it handles nulls, empty texts and duplicate rows;
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from vigilist.llm.frames import settle
from vigilist.llm.mixing import mix_sources
from vigilist.llm.near_duplicates import drop_near_duplicates
from vigilist.llm.pieces import encode_and_verify, add_occurrence_index
from vigilist.llm.quality_classifier import score_quality
from vigilist.llm.queries import (
    GOOD_SCORE_THRESHOLD,
    TRAINING_MIX,
    load_piece_vocabulary,
    quality_model,
    read_corpus_table,
    with_domain,
)
from vigilist.llm.repeated_spans import remove_repeated_spans
from vigilist.sources.scratch import unpin

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is scored as empty.
    """
    scored = score_quality(docs, quality_model(spark, sf_dir))
    return scored.filter(col("score") >= GOOD_SCORE_THRESHOLD).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, keeping the lowest-id row per cluster. All null-text rows are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated span, and drop documents that become empty.

    Rows with no removed spans, including those whose text was already null or empty, pass through unchanged.
    """
    deduplicated = remove_repeated_spans(docs)
    was_modified = col("n_removed") > 0
    recounted = deduplicated.withColumn(
        "n_chars", when(was_modified, length("text")).otherwise(col("n_chars"))
    )
    return recounted.filter(~was_modified | (col("text") != "")).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix, returning a document once for each epoch that includes it.

    Texts without words are never sampled. A null language or source is treated as its own group.
    """
    return mix_sources(with_domain(docs), TRAINING_MIX).select(*DOCUMENT_COLUMNS)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its piece ids (null for null text), and flag whether the encoding round-trips.

    Duplicate rows are occurrences of the same document. They are indexed in ``use``, which seeds merge dropout
    so that each occurrence drops different merges.
    """
    encoded = encode_and_verify(
        add_occurrence_index(docs), load_piece_vocabulary(), seed=col("use")
    )
    return encoded.select("doc_id", "lang", "source", "piece_ids", "lossless", "use")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is kept as Parquet until the next stage's output is materialized."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
        unpin(*previous_outputs)
        previous_outputs = [docs]
    return docs

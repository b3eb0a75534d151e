"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    sha2,
    size,
    struct,
    when,
)

from vigilist.llm.conversations import repair_conversations
from vigilist.llm.embedding_duplicates import near_duplicate_vectors
from vigilist.llm.frames import evaluate_once, settle, split_words
from vigilist.llm.language import identify_language, train_language_model
from vigilist.llm.main_text import (
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_extractor,
)
from vigilist.llm.mixing import MixConfig, mix_sources
from vigilist.llm.near_duplicates import near_duplicate_classes
from vigilist.llm.neighbours import nearest_neighbours
from vigilist.llm.pieces import (
    Vocabulary,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from vigilist.llm.practice_pages import generate_synthetic_pages
from vigilist.llm.quality_classifier import score_quality, train_quality_model
from vigilist.llm.quality_rules import apply_quality_rules
from vigilist.llm.repeated_spans import remove_repeated_spans
from vigilist.llm.sharding import (
    ShardPlan,
    assign_shards,
    build_duplicate_links,
    record_size,
)
from vigilist.llm.token_alignment import align_tokens, count_id_pairs, score_alignments
from vigilist.llm.tokenizer_files import read_tokenizer

# Minimum score for a text to be classified as high quality.
GOOD_SCORE_THRESHOLD = 0.5

# The sources of the curated domains; every other source is web text.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9", "src10"),
}
# Upweights the curated domains and lower-resource languages; sources within them are weighted equally.
TRAINING_MIX = MixConfig(
    weights={
        "domain": {"web": 0.4, "reference": 0.3, "news": 0.3},
        "lang": {"en": 4, "de": 1.5, "fr": 1.5, "es": 1.5},
        "source": {},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(3, 1)


def quality_model(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Train the quality classifier on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    documents = read_corpus_table(spark, data_dir, "documents")
    return train_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_piece_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``model_path``, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    return load_vocabulary(model_path or _tokenizer_path("piece_bpe_32k.model"))


def with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    clustered = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clustered.select(
        "doc_id",
        "class_id",
        "class_size",
        equal_null("doc_id", "class_id").alias("kept"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(4, 2)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans and return each document's removed word count and a digest of the remaining words."""

    def summarise_words(words: Column) -> Column:
        return struct(
            size(words).alias("words"), sha2(concat_ws(" ", words), 256).alias("sha256")
        )

    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_removed",
        evaluate_once(split_words("text"), summarise_words).alias("kept"),
    ).select(
        "doc_id",
        (col("kept.words") + col("n_removed")).alias("n_words"),
        "n_removed",
        col("kept.sha256").alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using ``source`` as the host."""
    results = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), host=col("source")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether it is kept."""
    components = near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each epoch that uses it."""
    return mix_sources(
        with_domain(read_corpus_table(spark, data_dir, "documents")), TRAINING_MIX
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to piece ids with BPE dropout and check that they decode to the original text."""
    vocabulary = load_piece_vocabulary(model_path)
    decoded = decode_pieces(
        encode_pieces(read_corpus_table(spark, data_dir, "documents"), vocabulary),
        vocabulary,
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        coalesce(array_size("piece_ids"), lit(0)).cast("bigint").alias("n_pieces"),
        equal_null("decoded", "text").alias("lossless"),
    )


def page_texts(spark: SparkSession, data_dir: str, sample_size: int = 200) -> DataFrame:
    """Extract the main text of every page.

    The extractor is trained on synthetic pages plus any sampled input pages that can be labelled from their markup.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = settle(
        generate_synthetic_pages(spark).union(
            label_by_markup(sample_pages(pages, sample_size))
        )
    )
    extracted = extract_main_text(pages, train_extractor(labelled))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard, slot and checksum. Shards are balanced by bytes and co-locate duplicate texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would require a new layout.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    metadata_columns = {
        "size": record_size("text"),
        "text_crc32": crc32(coalesce("text", lit(""))),
    }
    return assign_shards(
        documents.withColumns(metadata_columns),
        build_duplicate_links(documents),
        ShardPlan(shards),
    ).select(
        "doc_id",
        *metadata_columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    first_path: str | None = None,
    second_path: str | None = None,
) -> DataFrame:
    """Align the output of two tokenizers for each document and score the aligned pairs by corpus frequency.

    Defaults to the byte-level and SentencePiece tokenizers in ``TOKENIZER_DIR``.
    """
    first_tokenizer = read_tokenizer(first_path or _tokenizer_path("byte_bpe_50k.json"))
    second_tokenizer = read_tokenizer(
        second_path or _tokenizer_path("piece_bpe_32k.model")
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = settle(align_tokens(texts, first_tokenizer, second_tokenizer))
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = score_alignments(aligned, count_id_pairs(aligned))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors and its messages after minimum-cost repair. Long ones are split into parts."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours, excluding itself, of each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings
    )

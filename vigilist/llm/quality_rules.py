"""Quality rules: per-document text metrics and removal of lines that are frequent across a host's documents.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from vigilist.llm.frames import (
    WORD_PATTERN,
    annotate,
    pack_rows,
    document_key,
    alias_key_columns,
    evaluate_once,
    settle,
    unpack_rows,
    split_words,
)
from vigilist.operators.joins import skew_join
from vigilist.sources.scratch import pin, unpin

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated n-grams. A line is boilerplate for a host if it appears in more than
    ``max_line_documents`` of the host's documents and in more than ``max_line_share`` of them. A document is
    flagged as ``depleted`` if boilerplate makes up more than ``max_removed_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.01
    max_removed_share: float = 0.5


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Each is encoded as a string ending in its start position,
    because Spark sorts strings many times faster than structs.
    """
    offsets = range(_REPEAT_WINDOW)
    last_start = size(words) - _REPEAT_WINDOW

    def encode_ngram(start: Column) -> Column:
        return concat_ws(" ", *[words[start + offset] for offset in offsets], start)

    def get_ngram(entry: Column) -> Column:
        return substring_index(entry, " ", _REPEAT_WINDOW)

    def get_start(entry: Column) -> Column:
        return substring_index(entry, " ", -1).cast("int")

    def find_duplicate_starts(entries: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), last_start),
            lambda i: get_ngram(entries[i - 1]) == get_ngram(entries[i]),
        )
        return flatten(
            transform(
                duplicate_indices,
                lambda i: array(get_start(entries[i - 1]), get_start(entries[i])),
            )
        )

    starts = evaluate_once(
        sort_array(transform(sequence(lit(0), last_start), encode_ngram)),
        find_duplicate_starts,
    )
    word_positions = flatten(
        transform(starts, lambda start: array(*[start + offset for offset in offsets]))
    )
    return when(last_start > 0, size(array_distinct(word_positions))).otherwise(0)


def _text_metrics(text: Column) -> Column:
    text = coalesce(text, lit(""))
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": evaluate_once(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    return evaluate_once(split_words(text), compute_metrics)


def add_text_metrics(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add metrics for each full ``text``, and a ``base_failed`` flag for text that is too short or too repetitive.

    The metrics are ``n_words``; ``word_chars``, the total word length; ``n_symbols``, the count of
    ``#*$%&|<>`` characters; ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, the words in any trigram that occurs more than once. All are 0 for
    null or empty text, which therefore fails.
    """
    with_metrics = pack_rows(docs, {"measures": _text_metrics(col("text"))})
    metrics = {
        name: col("measures")[name]
        for name in with_metrics.schema["measures"].dataType.names
    }
    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * metrics["n_words"]
    )
    return unpack_rows(
        with_metrics,
        {
            **metrics,
            "base_failed": (metrics["n_words"] < thresholds.min_words) | is_repetitive,
        },
    )


def _hash_lines(docs: DataFrame, key_columns: dict[str, Column]) -> DataFrame:
    """Return one row per line containing a letter or digit, with a hash of its host and normalised text."""
    alphanumeric = regexp_replace(lower("content"), r"[^\p{L}\p{M}\p{N}]+", "")
    normalised_line = regexp_replace(alphanumeric, "[0-9]+", "0")
    return (
        docs.select(
            *alias_key_columns(key_columns),
            length("text").alias("doc_chars"),
            split("text", "\n").alias("lines")
        )
        .select(
            *key_columns, "doc_chars", posexplode("lines").alias("number", "content")
        )
        .filter(col("content").rlike(r"[\p{L}\p{N}]"))
        .withColumns(
            {"chars": length("content"), "line": xxhash64("host", normalised_line)}
        )
        .drop("content")
    )


def _find_boilerplate_lines(
    lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``line`` hashes above the thresholds. Spark's two-stage distinct count splits hot keys."""
    doc_count = count_distinct("doc_rank", "text_tag")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    return (
        skew_join(
            line_counts.filter(col("documents") > thresholds.max_line_documents),
            host_counts,
            ["host"],
        )
        .filter(col("documents") > thresholds.max_line_share * col("host_documents"))
        .select("line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return transform(remaining_indices, lambda i: lines[i])

    return array_join(evaluate_once(split(text, "\n"), filter_lines), "\n")


def remove_frequent_lines(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines from ``text`` that are boilerplate for the document's host.

    Lines are compared by their letters and digits, lowercased and with every number normalised to 0;
    lines with neither are never removed. Adds ``n_removed_lines`` and ``depleted`` (too much was removed).
    All rows are returned. Text with no boilerplate, including null or empty text, is unchanged and
    not flagged. Null hosts are grouped as one host, and duplicate rows count as one document.
    """
    key_columns = {**document_key(), "host": xxhash64(host)}
    lines = pin(_hash_lines(docs, key_columns))
    removals = settle(
        skew_join(
            lines, _find_boilerplate_lines(lines, thresholds), ["line"], "left_semi"
        )
        .distinct()
        .groupBy(*key_columns)
        .agg(
            collect_list("number").alias("numbers"),
            (F.sum("chars") / F.max("doc_chars")).alias("share"),
        )
    )
    unpin(lines)
    text = col("row.text")
    line_numbers = col("numbers")
    output_columns = {
        "text": when(isnull(line_numbers), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("bigint"),
        "depleted": coalesce(col("share") > thresholds.max_removed_share, lit(False)),
    }
    return annotate(docs, key_columns, removals, output_columns)


def apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute metrics on the raw text, remove boilerplate, and add ``kept`` (not ``base_failed`` or ``depleted``)."""
    cleaned = remove_frequent_lines(
        add_text_metrics(docs, thresholds), host, thresholds
    )
    return cleaned.withColumn("kept", ~col("base_failed") & ~col("depleted"))

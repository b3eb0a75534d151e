"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

For a word seen in any language, its cost in each language is its negative log frequency there, or a fixed
penalty if it is unseen there. An out-of-vocabulary word gets the mean cost of its longest character n-grams
seen in any language. The predicted language is the one with the lowest total cost over the text's words.

The model is a DataFrame of every word and n-gram seen in training. Its most frequent entries are broadcast, so
most words are scored map-side. The remaining words are hash-partitioned into groups, and each group fetches
the entries it may need through a single join with the model. Texts are read once and never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from vigilist.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    flat,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    split_batches,
    start_offsets,
    text_slices,
)
from vigilist.llm.frames import (
    annotate,
    pack_rows,
    document_key,
    group_by_sized_partitions,
    collect_top_rows,
    alias_key_columns,
    broadcast_with_task_init,
    settle,
    unpack_rows,
)
from vigilist.llm.words import Words, rolling_hashes, string_hashes, window_starts
from vigilist.operators.joins import skew_join
from vigilist.sources.scratch import unpin

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_COUNTING_BYTES = 8 << 20
_GROUP_BYTES = 4 << 20
# An unseen feature is penalized as if it were this many times rarer than one seen once in the largest language.
_PENALTY_RATIO = 10
# Above this many languages, the text slice size shrinks proportionally.
_LANGUAGES_PER_SLICE = 16

_PREDICTION_DDL = "lang_pred string, score double"
_KEY_DDL = "doc_rank bigint, text_tag bigint"
_PARTIAL_SCORES_DDL = f"{_KEY_DDL}, words bigint, savings array<double>, text string"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    longest_ngram: int
    entries: DataFrame
    """One row per hashed ``feature`` and index of a ``language`` it occurs in. ``saving`` is the penalty minus the
    feature's cost in that language, and ``occurrences`` is the feature's count across all languages."""


def _tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase letter sequences; digits and punctuation carry little language signal."""
    return Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " "))
    )


def _padded_characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the character hashes and padded lengths."""
    padded = [f" {word} " for word in words.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return mix64(code_points.astype(np.uint64)), np.fromiter(map(len, padded), np.int64)


def _hash_ngrams(
    char_hashes: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and the index of its word. Padding alone does not count as an n-gram."""
    if size == 1:
        starts = concat_ranges(start_offsets(lengths) + 1, lengths - 2)
        word_idx = parent_indices(lengths - 2)
    else:
        starts, word_idx = window_starts(lengths, size)
    return rolling_hashes(char_hashes, starts, size).view(np.int64), word_idx


def _count_features(labelled: DataFrame, max_ngram_size: int) -> DataFrame:
    """Count each ``feature`` by language and n-gram ``order``. N-grams are extracted from distinct words."""

    def split_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
        for batch in batches:
            yield from (
                (lang, batch.filter(pc.equal(batch["lang"], lang)))
                for lang in batch["lang"].unique()
            )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in split_by_language(split_batches(batches, _COUNTING_BYTES)):
            words = _tokenize_words(batch["text"])
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "text": words.vocabulary,
                    "times": counts,
                }
            )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in split_by_language(split_batches(batches)):
            padded = _padded_characters(batch["text"])
            features_by_order = {
                size: _hash_ngrams(*padded, size)
                for size in range(1, max_ngram_size + 1)
            }
            features_by_order[_WHOLE_WORD_ORDER] = string_hashes(batch["text"]).view(
                np.int64
            ), np.arange(len(batch))
            for order, (hashes, word_idx) in features_by_order.items():
                codes, features = pd.factorize(hashes)
                counts = np.bincount(codes, batch["times"].to_numpy()[word_idx]).astype(
                    np.int64
                )
                labels = {
                    "lang": pa.repeat(lang, len(counts)),
                    "order": pa.repeat(order, len(counts)),
                }
                yield pa.record_batch({**labels, "feature": features, "times": counts})

    return (
        labelled.mapInArrow(count_words, "lang string, text string, times bigint")
        .groupBy("lang", "text")
        .agg(F.sum("times").alias("times"))
        .mapInArrow(
            count_features, "lang string, order bigint, feature bigint, times bigint"
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("times").alias("times"))
    )


def train_language_model(docs: DataFrame, max_ngram_size: int = 5) -> LanguageModel:
    """Train on the word and n-gram counts of every ``text`` with a non-null ``lang``; duplicate rows count each time.

    No feature is pruned, regardless of its frequency or the number of languages. Only per-language totals
    are collected to the driver.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    counts = settle(_count_features(labelled, max_ngram_size))
    totals = (
        counts.groupBy("lang", "order").agg(F.sum("times").alias("total")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    totals = totals.join(
        totals.group_by("order").aggregate([("total", "max")]), "order"
    )
    totals_df = docs.sparkSession.createDataFrame(
        totals.append_column("language", pc.index_in(totals["lang"], languages))
    )

    saving = log(col("times") / col("total") * col("total_max") * _PENALTY_RATIO).cast(
        "float"
    )
    # Window partitions stay small: a feature has at most one row per language.
    occurrences = F.sum("times").over(Window.partitionBy("feature"))
    joined = counts.join(broadcast(totals_df), ["lang", "order"])
    entries = settle(
        joined.select(
            "feature",
            "language",
            saving.alias("saving"),
            occurrences.alias("occurrences"),
        )
    )
    unpin(counts)
    return LanguageModel(languages.to_pylist(), max_ngram_size, entries)


class _FeatureLookup:
    """In-memory index of all entries for a subset of a model's features. Entries must be sorted by feature."""

    def __init__(self, entries: pa.Table):
        self._languages = entries["language"].to_numpy()
        self._savings = entries["saving"].to_numpy()
        features = entries["feature"].to_numpy()
        self._firsts = run_starts(features)
        self._sizes = np.diff(self._firsts, append=len(features))
        self._features = pd.Index(features[self._firsts])

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        return self._features.get_indexer(hashes) >= 0

    def add_savings(
        self,
        hashes: np.ndarray,
        word_idx: np.ndarray,
        sums: np.ndarray,
        match_counts: np.ndarray,
    ) -> None:
        """Add each matched feature's savings to its word's per-language ``sums`` and increment ``match_counts``."""
        feature_idx = self._features.get_indexer(hashes)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        entry_idx = concat_ranges(self._firsts[feature_idx], self._sizes[feature_idx])
        flat_idx = self._languages[entry_idx].astype(np.int64) * len(
            match_counts
        ) + np.repeat(word_idx, self._sizes[feature_idx])
        sums += np.bincount(flat_idx, self._savings[entry_idx], sums.size).reshape(
            sums.shape
        )
        match_counts += np.bincount(word_idx, minlength=len(match_counts))


class _LanguageIdentifier:
    """Per-task scorer that holds a model's languages and most frequent entries."""

    def __init__(
        self, languages: list[str], max_ngram_size: int, top_entries: pa.Table
    ):
        self._languages = languages
        self._longest_ngram = max_ngram_size
        self._common = _FeatureLookup(top_entries)
        self.slice_bytes = (
            SLICE_BYTES
            * _LANGUAGES_PER_SLICE
            // max(len(languages), _LANGUAGES_PER_SLICE)
        )

    def _backoff(
        self, words: pa.Array, matches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature hashes and word indices per order, skipping words the caller has marked in ``matches``."""
        yield string_hashes(words).view(np.int64), np.arange(len(words))
        unmatched = np.flatnonzero(matches == 0)
        char_hashes, lengths = _padded_characters(words.take(unmatched))
        for size in range(self._longest_ngram, 0, -1):
            hashes, word_idx = _hash_ngrams(char_hashes, lengths, size)
            yield hashes, unmatched[word_idx]
            is_unmatched = matches[unmatched] == 0
            char_hashes = char_hashes[np.repeat(is_unmatched, lengths)]
            lengths = lengths[is_unmatched]
            unmatched = unmatched[is_unmatched]

    def _by_text(self, words: Words, savings: np.ndarray) -> np.ndarray:
        text_idx = parent_indices(words.counts)
        num_texts = len(words.counts)
        return np.column_stack(
            [np.bincount(text_idx, row[words.codes], num_texts) for row in savings]
        ).astype(float)

    def _blank(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((len(self._languages), len(words.vocabulary))), np.zeros(
            len(words.vocabulary), int
        )

    def draft(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's number of ``words``, the ``savings`` of its broadcast words, and the rest as ``text``."""
        words = _tokenize_words(texts)
        savings, match_counts = self._blank(words)
        self._common.add_savings(
            *next(self._backoff(words.vocabulary, match_counts)), savings, match_counts
        )
        is_unmatched = match_counts[words.codes] == 0
        unmatched_counts = np.bincount(
            parent_indices(words.counts)[is_unmatched], minlength=len(texts)
        )
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        return {
            "words": pa.array(words.counts * has_letter),
            "savings": to_list_array(
                np.full(len(texts), len(self._languages)),
                self._by_text(words, savings).ravel(),
            ),
            "text": pc.binary_join(
                to_list_array(
                    unmatched_counts, words.vocabulary.take(words.codes[is_unmatched])
                ),
                " ",
            ),
        }

    def wanted_features(self, texts: pa.Array) -> np.ndarray:
        """Return the distinct non-broadcast features that may be needed to score these texts."""
        words = Words.of(texts).vocabulary
        missing_features = []
        is_matched = np.zeros(len(words), bool)
        for hashes, word_idx in self._backoff(words, is_matched):
            is_broadcast = self._common.knows(hashes)
            is_matched[word_idx[is_broadcast]] = True
            missing_features.append(hashes[~is_broadcast])
        return pd.unique(np.concatenate(missing_features))

    def verdicts(
        self, partial_scores: pa.RecordBatch, *extra_lookups: _FeatureLookup
    ) -> dict[str, pa.Array]:
        words = Words.of(partial_scores["text"])
        sums, match_counts = self._blank(words)
        for hashes, word_idx in self._backoff(words.vocabulary, match_counts):
            for lookup in (self._common, *extra_lookups):
                lookup.add_savings(hashes, word_idx, sums, match_counts)
        totals = flat(partial_scores["savings"]).reshape(
            len(partial_scores), -1
        ) + self._by_text(words, sums / np.maximum(match_counts, 1))
        word_counts = partial_scores["words"].to_numpy()
        odds = np.exp(
            (totals - totals.max(axis=1, keepdims=True))
            / np.maximum(word_counts, 1)[:, None]
        )
        best_idx = np.where(
            word_counts > 0, totals.argmax(axis=1), len(self._languages)
        )
        labels = pa.array([*self._languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(best_idx),
            "score": pa.array((word_counts > 0) / odds.sum(axis=1)),
        }


def _predict_by_join(
    docs: DataFrame,
    model: LanguageModel,
    get_identifier: Callable[[], _LanguageIdentifier],
) -> DataFrame:
    """Return one materialized prediction per ``document_key``, fetching non-broadcast entries with a join."""
    key_cols = list(document_key())

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, get_identifier().slice_bytes):
            yield pa.record_batch(
                {name: batch[name] for name in key_cols}
                | get_identifier().draft(batch["text"])
            )

    def build_feature_requests(group: pa.Table) -> pa.Table:
        batch_features = [
            get_identifier().wanted_features(batch["text"])
            for batch in split_batches(group.to_batches())
        ]
        features = pd.unique(np.concatenate(batch_features))
        return pa.table(
            {"asker": pa.repeat(group["group"][0], len(features)), "feature": features}
        )

    def predict_group(group: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = _FeatureLookup(entries.sort_by("feature"))
        return pa.concat_tables(
            pa.table(
                {name: batch[name] for name in key_cols}
                | get_identifier().verdicts(batch, lookup)
            )
            for batch in split_batches(group.to_batches(), get_identifier().slice_bytes)
        )

    scored = docs.select(*alias_key_columns(document_key()), "text").mapInArrow(
        compute_partial_scores, _PARTIAL_SCORES_DDL
    )
    partial_scores = settle(scored.withColumn("number", monotonically_increasing_id()))
    total_bytes = (
        partial_scores.agg(
            F.sum(octet_length("text") + 8 * (len(model.languages) + len(key_cols)))
        ).first()[0]
        or 0
    )
    num_groups = max(
        -(-total_bytes // _GROUP_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed = partial_scores.withColumn(
        "group", pmod(xxhash64("number"), lit(num_groups))
    )

    grouped_texts = group_by_sized_partitions(
        bucketed.select("group", "text"), "group", num_groups, _GROUP_BYTES
    )
    requests = grouped_texts.applyInArrow(
        build_feature_requests, "asker bigint, feature bigint"
    )
    grouped_entries = group_by_sized_partitions(
        skew_join(requests, model.entries.drop("occurrences"), ["feature"]),
        "asker",
        num_groups,
        _GROUP_BYTES,
    )
    cogrouped = group_by_sized_partitions(
        bucketed, "group", num_groups, _GROUP_BYTES
    ).cogroup(grouped_entries)
    predictions = settle(
        cogrouped.applyInArrow(
            predict_group, f"{_KEY_DDL}, {_PREDICTION_DDL}"
        ).dropDuplicates(key_cols)
    )
    unpin(partial_scores)
    return predictions


def identify_language(
    docs: DataFrame, model: LanguageModel, broadcast_entries: int = 1_000_000
) -> DataFrame:
    """Add ``lang_pred``, the language of the whole ``text``, and ``score``, its probability from the mean word cost.

    A text that is null or has no letters gets ``und`` and a score of 0, as does every text if the model
    has no languages. Ties, such as for a text in an unknown script, go to the first language by name.
    Duplicate rows get the same prediction.

    At most ``broadcast_entries`` entries are broadcast. The rest are fetched by a join, with the same result.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    top_entries, is_complete = collect_top_rows(
        model.entries, "occurrences", broadcast_entries
    )
    init_args = (
        model.languages,
        model.longest_ngram,
        top_entries.drop_columns("occurrences").sort_by("feature"),
    )
    get_identifier = broadcast_with_task_init(
        docs.sparkSession, _LanguageIdentifier, *init_args
    )
    output_cols = ("lang_pred", "score")
    if not is_complete:
        predictions = _predict_by_join(docs, model, get_identifier)
        return annotate(
            docs, document_key(), predictions, {name: col(name) for name in output_cols}
        )

    @arrow_udf(_PREDICTION_DDL)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch, get_identifier().slice_bytes)
        ):
            yield pa.record_batch(
                get_identifier().verdicts(
                    pa.record_batch(get_identifier().draft(texts))
                )
            ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on the language does not make Spark evaluate it twice.
    with_predictions = pack_rows(
        docs, {"verdict": identify.asNondeterministic()("text")}
    )
    return unpack_rows(
        with_predictions, {name: col("verdict")[name] for name in output_cols}
    )

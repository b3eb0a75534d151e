"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The features are unigrams, bigrams and word shapes. A shape encodes only a word's punctuation and
whether it repeats the previous word, so it detects low-quality text even when the words are unseen.
A feature's value is the square root of its relative frequency in the text, which normalises for
text length.

The update rule follows McMahan et al., "Ad Click Prediction" (KDD 2013). In each epoch, every
partition of the examples is trained independently from the same state, and Spark averages the
state deltas (McDonald, Hall and Mann, NAACL 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from vigilist.llm.arrays import (
    flat,
    parent_indices,
    pack_by_address,
    mix64,
    split_batches,
    text_slices,
)
from vigilist.llm.frames import settle
from vigilist.llm.words import Words, rolling_hashes, string_hashes, window_starts
from vigilist.operators.joins import having_partner
from vigilist.sources.scratch import unpin

_EXAMPLES_PER_LEARNER = 2500
# Each partition's state delta is shuffled and averaged in blocks of this many values.
_STATE_BLOCK_SIZE = 1 << 16
_STATE_DELTA_SCHEMA = "address bigint, change array<float>"


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. A model has ``2 ** feature_bits`` weights, which bounds the broadcast size."""

    feature_bits: int = 20
    epochs: int = 4
    learning_rate: float = 2.0
    smoothing: float = 1.0
    l1: float = 0.3
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from adjusted gradient sums ``z`` and sums of squared gradients ``n``."""
        curvature = (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / curvature

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update the state in place for one example."""
        old_n = n[features]
        weights = self.weights(z[features], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - weights * (np.sqrt(new_n) - np.sqrt(old_n)) / self.learning_rate
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _features(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix as (text index, feature, value) arrays, sorted by text. Feature 0 is the intercept."""
    words = Words.of(texts)
    unigram_rows = parent_indices(words.counts)
    unigrams = words.hashes()
    bigram_starts, bigram_rows = window_starts(words.counts, 2)
    shapes = string_hashes(
        pc.replace_substring_regex(words.vocabulary, r"[\pL\pM\pN]+", "w"), seed=1
    )[words.codes]
    repeat_indices = (
        bigram_starts[words.codes[bigram_starts] == words.codes[bigram_starts + 1]] + 1
    )
    shapes[repeat_indices] = mix64(shapes[repeat_indices])

    hashes = np.concatenate(
        [unigrams, shapes, rolling_hashes(unigrams, bigram_starts, 2)]
    )
    flat_indices = (
        np.concatenate([unigram_rows, unigram_rows, bigram_rows]) * size
        + 1
        + (hashes % (size - 1)).astype(np.int64)
    )
    flat_indices, counts = np.unique(
        np.append(flat_indices, np.arange(len(texts)) * size), return_counts=True
    )
    row_indices, features = np.divmod(flat_indices, size)
    return (
        row_indices,
        features,
        np.where(
            features == 0, 1, np.sqrt(counts / np.maximum(words.counts, 1)[row_indices])
        ),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample the labelled ids with the lowest seeded hash (``draw``) and return their texts, materialised."""
    labels_by_doc = labels.filter(isnotnull("label")).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(isnotnull("text"))
    sampled_labels = settle(
        having_partner(
            labels_by_doc.agg(avg(col("label").cast("double")).alias("label")),
            texts,
            ["doc_id"],
        )
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = settle(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("draw", "text", "label")
        .distinct()
    )
    unpin(sampled_labels)
    return examples


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    num_partitions: int,
    config: FtrlConfig,
    number: int,
) -> np.ndarray:
    """Train one pass over each partition and return the state (z, n) averaged across partitions."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = local_state = broadcast_state.value.astype(np.float64)
        for batch in split_batches(batches):
            row_indices, features, values = _features(batch["text"], len(z))
            row_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            for (start, stop), label in zip(
                pairwise(row_offsets), batch["label"].to_numpy()
            ):
                config.learn(z, n, features[start:stop], values[start:stop], label)
        delta = (local_state - broadcast_state.value).astype(np.float32).ravel()
        yield pack_by_address(np.arange(len(delta)) // _STATE_BLOCK_SIZE, change=delta)

    def average_deltas(table: pa.Table) -> pa.Table:
        total = (
            flat(table["change"]).reshape(len(table), -1).sum(axis=0, dtype=np.float64)
        )
        return pa.table(
            {
                "address": table["address"][:1],
                "change": [(total / num_partitions).astype(np.float32)],
            }
        )

    shuffle_key = xxhash64("draw", lit(number))
    averaged_blocks = settle(
        examples.repartitionById(
            num_partitions, pmod(shuffle_key, lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(shuffle_key, "text")
        .mapInArrow(train_partition, _STATE_DELTA_SCHEMA)
        .groupBy("address")
        .applyInArrow(average_deltas, _STATE_DELTA_SCHEMA)
    )
    delta = flat(averaged_blocks.toArrow().sort_by("address")["change"])
    broadcast_state.destroy()
    unpin(averaged_blocks)
    return state + delta.reshape(state.shape)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_examples: int = 20_000,
    seed: int = 0,
) -> np.ndarray:
    """Train on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad) and the matching texts, and return the weights.

    At most ``max_examples`` labelled ids are sampled using a seeded hash. Rows with a null id, label or
    text are ignored, duplicate rows count once, and multiple labels for an id are averaged. With no
    examples, all weights are 0 and every text scores 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_examples, seed)
    num_partitions = -(-examples.count() // _EXAMPLES_PER_LEARNER)
    state = np.zeros((2, 2**config.feature_bits), np.float32)
    for epoch in range(config.epochs if num_partitions else 0):
        state = _train_epoch(examples, state, num_partitions, config, epoch)
    unpin(examples)
    pa.default_memory_pool().release_unused()
    return config.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality. No other column affects it.

    Null or empty text is scored using only the intercept.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                row_indices, features, values = _features(
                    texts[row_slice], len(broadcast_weights.value)
                )
                yield pa.array(
                    _sigmoid(
                        np.bincount(
                            row_indices, broadcast_weights.value[features] * values
                        )
                    )
                )

    # Mark the UDF as nondeterministic so that filtering on the score does not make Spark evaluate it twice.
    return docs.withColumn("score", score.asNondeterministic()("text"))

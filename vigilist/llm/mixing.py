"""Mix a corpus to target weights by hierarchical token budget allocation.

The corpus is a tree, typically of domains, their languages and their sources. A token budget is allocated
top-down in proportion to the weights. A node that cannot fill its share, even at the maximum number of
epochs, contributes its full capacity, and the shortfall is redistributed to its siblings; only what they
cannot cover together moves to branches higher up. Each leaf then samples its documents in a seeded order,
different for every epoch, until its quota is met.

No text is shuffled. The cutoff for each leaf's last epoch is computed from a table of token counts, and the
documents are then selected map-side.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from vigilist.llm.frames import pack_rows, alias_key_columns, unpack_rows, split_words
from vigilist.operators.sequences import running_total
from vigilist.sources.scratch import pin, unpin

Path = tuple[Hashable, ...]


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a corpus mix.

    ``weights`` maps the column of each level, from the root down, to the weights among siblings on that
    level. A weight is looked up by a node's full path, such as ``("news", "de")``, then by its own value;
    unlisted nodes, including null ones, default to ``other_weight``. A node with weight 0 is excluded.

    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the input's total token count. No document
    is used more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[Hashable, float]]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    other_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            not self.weights
            or min(
                *explicit_weights,
                self.other_weight,
                self.corpus_share,
                self.tokens or 0,
            )
            < 0
        ):
            raise ValueError(
                "a recipe needs at least one level, and no negative weight or budget"
            )
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be positive")

    def weight(self, path: Path) -> Fraction:
        level = list(self.weights.values())[len(path) - 1]
        return Fraction(str(level.get(path, level.get(path[-1], self.other_weight))))


def allocate_leaf_quotas(
    leaf_tokens: Mapping[Path, int], config: MixConfig
) -> dict[Path, int]:
    """Return the number of tokens to sample from each leaf, given each leaf's token count.

    The quotas sum to the budget, or to the total capacity of the leaves if that is smaller.
    """
    children: dict[Path, set[Path]] = defaultdict(set)
    capacity: dict[Path, int] = defaultdict(int)
    for leaf, tokens in leaf_tokens.items():
        path_nodes = [leaf[:depth] for depth in range(1, len(leaf) + 1)]
        for node in path_nodes if all(map(config.weight, path_nodes)) else []:
            children[node[:-1]].add(node)
            capacity[node] += tokens * config.max_epochs
    quotas = dict.fromkeys(leaf_tokens, 0)

    def allocate_budget(parent: Path, budget: int) -> None:
        if parent in quotas:
            quotas[parent] = budget
        # Allocate in ascending order of capacity per weight, so unused budget carries over to the remaining siblings.
        siblings = sorted(
            children[parent],
            key=lambda node: (capacity[node] / config.weight(node), repr(node)),
        )
        remaining_weight = sum(map(config.weight, siblings))
        for node in siblings:
            share = min(
                capacity[node], round(budget * config.weight(node) / remaining_weight)
            )
            allocate_budget(node, share)
            budget = budget - share
            remaining_weight = remaining_weight - config.weight(node)

    default_budget = round(config.corpus_share * sum(leaf_tokens.values()))
    allocate_budget((), default_budget if config.tokens is None else config.tokens)
    return quotas


def _build_sampling_plan(
    token_counts: DataFrame, config: MixConfig, max_leaves: int
) -> DataFrame:
    """Split each ``leaf``'s nonzero quota into ``whole_epochs`` and ``rest``, the tokens to sample from the next epoch."""
    totals = (
        token_counts.groupBy("leaf")
        .agg(F.sum("n_tokens"))
        .limit(max_leaves + 1)
        .collect()
    )
    if len(totals) > max_leaves:
        raise ValueError(
            f"the tree has more than {max_leaves} leaves; use coarser levels or raise max_leaves"
        )
    leaf_tokens = {tuple(leaf): total for leaf, total in totals}
    plan = [
        (leaf, *divmod(quota, leaf_tokens[leaf]))
        for leaf, quota in allocate_leaf_quotas(leaf_tokens, config).items()
        if quota
    ]
    schema = (
        StructType([token_counts.schema["leaf"]])
        .add("whole_epochs", "long")
        .add("rest", "long")
    )
    return pin(token_counts.sparkSession.createDataFrame(plan, schema).coalesce(1))


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    token_count: Column | None = None,
    max_leaves: int = 100_000,
) -> DataFrame:
    """Sample ``docs`` to the target weights, returning one row per document for each epoch it is sampled in.

    Adds the zero-based ``epoch``, the document's ``n_tokens``, and ``draw``, its sort key within the leaf's
    epoch. ``token_count`` gives a document's token count and defaults to its word count. A document is
    selected if it starts within its leaf's quota, so a leaf overshoots by less than one document. Rows with
    the same id and text are selected or dropped together. Documents without tokens are never selected, and a
    null in a level's column is treated like any other value.

    Per-leaf totals are collected and the plan is broadcast, so more than ``max_leaves`` leaves raises ``ValueError``.
    """
    key_cols = {
        "leaf": struct(*config.weights),
        "document": xxhash64(
            lit(config.seed).cast("bigint"), col("doc_id").cast("bigint"), "text"
        ),
        "n_tokens": greatest(
            size(split_words("text")) if token_count is None else token_count, lit(0)
        ).cast("bigint"),
    }

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64("document", epoch_col)

    token_counts = pin(docs.select(*alias_key_columns(key_cols)))
    plan = _build_sampling_plan(token_counts, config, max_leaves)
    counts_with_plan = token_counts.join(
        broadcast(plan.filter(col("rest") > 0)), "leaf"
    )
    last_epochs = counts_with_plan.select(
        "leaf", build_sort_key("whole_epochs").alias("draw"), "n_tokens", "rest"
    )
    cutoffs = (
        running_total(last_epochs, "leaf", ["draw"], "n_tokens", "so_far")
        .filter(col("so_far") - col("n_tokens") < col("rest"))
        .groupBy("leaf")
        .agg(F.max("draw").alias("last_draw"))
    )
    plan_with_cutoffs = pin(plan.join(cutoffs, "leaf", "left"))
    unpin(token_counts, plan)

    in_last_epoch = coalesce(
        build_sort_key("whole_epochs") <= col("last_draw"), lit(False)
    )
    num_epochs = col("whole_epochs") + in_last_epoch.cast("bigint")
    epochs = when(
        (num_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0).cast("bigint"), num_epochs - 1),
    )
    sampled = (
        pack_rows(docs, key_cols)
        .join(broadcast(plan_with_cutoffs), "leaf")
        .withColumn("epoch", explode(epochs))
    )
    return unpack_rows(
        sampled,
        {
            "epoch": col("epoch").cast("int"),
            "n_tokens": col("n_tokens"),
            "draw": build_sort_key("epoch"),
        },
    )

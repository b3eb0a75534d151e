"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF is trained on labelled pages: rows with the ``html`` and the expected ``text``, one block per
line. These can be labelled by hand, derived by ``label_by_markup`` from pages with semantic article
markup, or produced by ``generate_synthetic_pages``. Extraction needs no shuffle; each page is parsed,
featurized and decoded within its partition.
"""

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnotnull, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from vigilist.llm.arrays import text_slices
from vigilist.llm.block_features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    add_position_features,
)
from vigilist.llm.chain_crf import CHAIN_SCHEMA, ChainModel, fit, viterbi
from vigilist.llm.frames import settle
from vigilist.llm.html_blocks import Block, parse_page, join_block_text
from vigilist.sources.scratch import unpin

# Elements that HTML semantics define as separate from the surrounding article.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})


class Extractor(NamedTuple):
    """Two CRFs: the first locates the page's main content, and the second labels blocks given that location."""

    first: ChainModel
    second: ChainModel


def _apply_page_udf(extract: Callable[[str], str | None]) -> Column:
    @arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for rows in text_slices(pages):
                yield pa.array(
                    [extract(html or "") for html in pages[rows].to_pylist()],
                    pa.string(),
                )

    # Mark the UDF nondeterministic so that a filter on the text does not make Spark parse every page twice.
    return apply.asNondeterministic()("html")


def sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct non-null pages by hash, returning one row per page."""
    page_hash = xxhash64("html")
    non_null_pages = pages.where(isnotnull("html"))
    cutoff = (
        non_null_pages.select(page_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    return non_null_pages.where(page_hash <= lit(cutoff)).dropDuplicates(["html"])


def _extract_marked_article(html: str) -> str | None:
    page = parse_page(html)
    if sum(element.tag == "article" for element in page.elements) != 1:
        return None
    in_article = {None: False}
    for element in page.elements:
        is_inside = in_article[element.parent] or element.tag == "article"
        in_article[element] = is_inside and element.tag not in _BOILERPLATE_TAGS
        if in_article[element.parent] and in_article[element] and element.names:
            return None
    is_content = [
        in_article[block.element] and 2 * block.linked_chars < len(block.text)
        for block in page.blocks
    ]
    return join_block_text(page.blocks, is_content)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages that have unambiguous markup with the text of their only ``article``, excluding boilerplate.

    Pages with a named element inside that content are dropped, as labelling them would mean guessing from the name.
    """
    return pages.select(
        "html", _apply_page_udf(_extract_marked_article).alias("text")
    ).where(isnotnull("text"))


def block_labels(blocks: list[Block], text: str) -> list[int]:
    """Label each block 1 if it is part of ``text``, else 0. A line may omit one or all of its inline leaves."""
    target_lines = text.split("\n")
    target_set, lines = set(target_lines), []
    for start, end in pairwise(
        [*(i for i, block in enumerate(blocks) if block.glue == "\n"), len(blocks)]
    ):
        inline_idx = [i for i in range(start, end) if blocks[i].is_inline]
        masks = [
            [int(i not in omitted) for i in range(start, end)]
            for omitted in ([], *([i] for i in inline_idx), inline_idx)
        ]
        keep_mask = max(
            masks,
            key=lambda mask: join_block_text(blocks[start:end], mask) in target_set,
        )
        lines.append(
            (
                join_block_text(blocks[start:end], keep_mask),
                slice(start, end),
                keep_mask,
            )
        )

    labels = [0] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, [line for line, _, _ in lines], target_lines
    ).get_matching_blocks():
        for _, block_slice, keep_mask in lines[start : start + size]:
            labels[block_slice] = keep_mask
    return labels


def _fit_crf(
    sample: DataFrame, max_blocks: int, first_stage: ChainModel | None
) -> ChainModel:
    schema = CHAIN_SCHEMA.append(pa.field("draw", pa.int64()))

    def featurize_page(html: str, text: str, draw: int) -> Iterator[dict]:
        if 0 < len((page := parse_page(html)).blocks) <= max_blocks:
            features, transitions = extract_block_features(page)
            features = (
                add_position_features(
                    page, features, viterbi(first_stage, features, transitions)
                )
                if first_stage
                else features
            )
            yield dict(
                zip(
                    schema.names,
                    (
                        list(map(sorted, features)),
                        transitions,
                        block_labels(page.blocks, text),
                        draw,
                    ),
                )
            )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    example
                    for row in batch.to_pylist()
                    for example in featurize_page(**row)
                ],
                schema,
            )

    examples = (
        sample.withColumn("draw", xxhash64("html"))
        .mapInArrow(featurize_batches, from_arrow_schema(schema))
        .toArrow()
    )
    if not len(examples):
        raise ValueError("there is no labelled page to learn from")
    return fit(examples.sort_by("draw"), NUM_TRANSITION_TYPES)


def train_extractor(
    labelled: DataFrame, max_pages: int = 2500, max_blocks: int = 500
) -> Extractor:
    """Fit both CRFs on a sample of at most ``max_pages`` labelled pages, skipping those over ``max_blocks`` blocks.

    Executors parse and featurize the pages; the two limits bound what is collected to the driver for fitting. Rows
    with nulls are dropped and pages are deduplicated. Raises ``ValueError`` if no page with a block remains.
    """
    sampled_pages = sample_pages(labelled.select("html", "text").dropna(), max_pages)
    training_pages = settle(
        sampled_pages.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )
    first_stage = _fit_crf(training_pages, max_blocks, None)
    extractor = Extractor(
        first_stage, _fit_crf(training_pages, max_blocks, first_stage)
    )
    unpin(training_pages)
    return extractor


def extract_page_text(html: str, model: Extractor) -> str:
    page = parse_page(html)
    features, transitions = extract_block_features(page)
    augmented_features = add_position_features(
        page, features, viterbi(model.first, features, transitions)
    )
    return join_block_text(
        page.blocks, viterbi(model.second, augmented_features, transitions)
    )


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Add ``text``: the blocks of the whole ``html`` that the model classifies as main content, one per line.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one
    space. Scripts, styles, comments, controls and hidden elements are always excluded. A page that is null,
    empty or has no article yields an empty string; truncated or malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, so duplicates are preserved and get the same text.
    """
    return pages.withColumn(
        "text", _apply_page_udf(lambda html: extract_page_text(html, model))
    )

"""Test HTML parsing, CRF inference against brute force, and extraction on held-out pages. All pages are synthetic."""

import math
import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import collect_and_check_columns, prose, with_conflicting_columns
from tests.support import assert_same_rows, frame
from vigilist.llm import chain_crf
from vigilist.llm.html_blocks import parse_page, join_block_text
from vigilist.llm.main_text import (
    block_labels,
    extract_main_text,
    label_by_markup,
    train_extractor,
)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; b&#x21;&nbsp; &copy\n c</p>", ["a &amp; b! © c"]),
        (
            "<P><b>open<br>bold<p>wo<i>r</b>d</i><li>x<li>y",
            ["open bold", "word", "x", "y"],
        ),
        (
            "<div>before<p>inside</p>after</div></div></p>stray",
            ["before", "inside", "after", "stray"],
        ),
        (
            '<script>t="</p><p>"</script><style>p{}</style><!-- <p>no --><!DOCTYPE x>yes',
            ["yes"],
        ),
        ('<a title="a > b">1 < 2</a><hr><td>x<td>y', ["1 < 2", "x", "y"]),
        (
            '<p hidden>no<p style="display: none">no<p class="not hidden">yes<button>no</button><svg/>!',
            ["yes!"],
        ),
        ("<title>no</title><p>cut off<a href='x", ["cut off"]),
        ("<p>open comment<!-- <p>no", ["open comment"]),
    ],
)
def test_splits_pages_into_visible_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_named_inline_element_is_separate_block_only_for_complete_sentences():
    blocks = parse_page(
        '<p>A <b id="x">bold</b> word.<ins id="y">Buy!</ins> More.<p><i id="z">Next</i>'
    ).blocks
    assert [block.text for block in blocks] == ["A bold word.", "Buy!", "More.", "Next"]
    assert join_block_text(blocks, [1, 1, 1, 1]) == "A bold word.Buy! More.\nNext"
    for labels in ([1, 0, 1, 1], [1, 1, 1, 0], [0, 0, 0, 1]):
        assert block_labels(blocks, join_block_text(blocks, labels)) == labels


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    steps = [0, 1, 1, 0, 1]
    scores = rng.standard_normal(6)
    transitions = rng.standard_normal((3, 2, 2))
    potentials = transitions[[2, *steps]] + scores[:, None, None] * [0, 1]

    weights, expected = {}, np.zeros((6, 2, 2))
    for labels in product((0, 1), repeat=6):
        indices = range(6), (0, *labels[:-1]), labels
        weights[labels] = math.exp(potentials[indices].sum())
        expected[indices] += weights[labels]
    batch_marginals = chain_crf.pair_marginals(
        np.concatenate([potentials[:2], potentials]), np.array([2, 6])
    )
    assert batch_marginals[2:] == pytest.approx(expected / sum(weights.values()))
    model = chain_crf.ChainModel(dict(zip("abcdef", scores)), transitions.tolist())
    decoded = chain_crf.viterbi(model, [[name, "unseen"] for name in "abcdef"], steps)
    assert tuple(decoded) == max(weights, key=weights.get)


def page(seed: int) -> tuple[str, str]:
    """Generate an (html, main text) pair, marked up with either semantic tags or divs with random class names."""
    rng = random.Random(seed)
    is_semantic = rng.random() < 0.5

    def wrap(tag, content):
        return (
            f"<{tag}>{content}</{tag}>"
            if is_semantic
            else f'<div class="c{rng.randrange(999)}">{content}</div>'
        )

    headline = prose(rng, 4)
    paragraphs = [
        prose(rng, rng.choice([1, 30, 60])) + "." for _ in range(rng.randint(3, 7))
    ]
    sections = [
        wrap("nav", "".join(f'<li><a href="/">{prose(rng, 1)}</a>' for _ in range(4))),
        wrap(
            "article",
            f"<h1>{headline}</h1>"
            + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        ),
        wrap(
            "aside",
            "".join(
                f"<div><p>{prose(rng, 25)}.</p></div>" for _ in range(rng.randrange(3))
            ),
        ),
        wrap("footer", f"<p>{prose(rng, 12)}.</p>"),
    ]
    return f"<title>{headline}</title><body>{''.join(sections)}", "\n".join(
        [headline, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "text"), ("<p>html", None), ("", ""), page(0)]
    return train_extractor(
        frame(spark, "html string, text string", [*map(page, range(80)), *edge_cases])
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, model):
    long_article = [
        "Long",
        *(
            f"Paragraph number {number} of a very long article."
            for number in range(5000)
        ),
    ]
    cases = [
        *map(page, range(100, 140)),
        page(100),
        (None, ""),
        ("", ""),
        ("<script>", ""),
        ("<b><div>" * 20_000, ""),
    ]
    cases.append(
        (
            "<article><h1>" + "<p>".join(long_article).replace("<p>", "</h1><p>", 1),
            "\n".join(long_article),
        )
    )
    pages = with_conflicting_columns(
        frame(spark, "html string, text string", [(html, "stale") for html, _ in cases])
    )
    assert_same_rows(
        [row[:2] for row in collect_and_check_columns(extract_main_text(pages, model))],
        cases,
    )


def test_label_by_markup_requires_single_unambiguous_article(spark):
    html = '<nav>menu</nav><article><p>story<aside class="ad">buy</aside><p><a href="/">next</a></article>'
    ambiguous_html = html.replace("aside", "div")
    pages = frame(
        spark,
        "html string",
        [(html,), (html * 2,), (ambiguous_html,), ("<p>plain",), (None,)],
    )
    assert_same_rows(label_by_markup(pages), [(html, "story")])


def test_empty_input_returns_empty_result_and_fails_training(spark, model):
    empty_df = frame(spark, "html string, text string", [])
    assert extract_main_text(empty_df, model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(empty_df)

"""The page query on the sample pages, on held-out layouts and on hand-written pages. The last two are made up."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import sample_dir
from vigilist.llm.practice_pages import practice_page
from vigilist.llm.queries import page_texts

ARTICLE_LINES = [
    "Tides & moons",
    "The sea rises twice a day, and falls as often.",
    "Why",
    "The moon pulls at it.",
]
BODY = """<h1>Tides &amp; moons</h1><p>The sea rises <i>twice</i> a day,
    and falls as often.<h2>Why</h2><p>The moon pulls at it."""
USER_COMMENT = (
    "I have lived by the sea for forty years, and nobody ever told me any of this, so thank you very much. "
    * 3
)
HANDWRITTEN_PAGES = [
    f"<header><h1>Daily Wave</h1></header><article>{BODY}</article><section id='comments'><p>{USER_COMMENT}</section>",
    f"<div class='cookie-banner'><p>{USER_COMMENT}</div><main>{BODY}</main><aside><h3>More</h3><p>{USER_COMMENT}</aside>",
    f"<div id='menu'><a href='/'>Home</a></div><div id='content'>{BODY}</div><div id='footer'>{USER_COMMENT}</div>",
    f"<article>{BODY}<aside><p>{USER_COMMENT}</aside><form><p>Subscribe now.<input></form><footer>Share</footer></article>",
    f"<article>{BODY}<div class='comments'><article><p>{USER_COMMENT}</article><article><p>{USER_COMMENT}</article></div>",
    f"<table><tr><td><a href='/'>Home</a> | <a href='/a'>About</a><td>{BODY}</table><p>&copy; 2020 Daily Wave",
]
HEADLINE = "<h1>Tides &amp; moons</h1>"
FIRST = f"<p>{ARTICLE_LINES[1]}</p>"
REST = f"<h2>Why</h2><p>{ARTICLE_LINES[3]}</p>"
ADVERT = "Boats at half price, only this week."
# Boilerplate keywords appear in the attributes of the article or of elements within it.
MISLEADING_MARKUP_PAGES = [
    *(
        f"<nav><a href='/'>Home</a></nav><{element}>{BODY}</{element.split()[0]}><footer>Daily Wave</footer>"
        for element in (
            *(
                "article class='post comments-open'",
                "article class='post section-legal'",
            ),
            *(
                "article class='story topic-social'",
                "article aria-label='The dark side of the moon'",
            ),
            *(
                "article class='cookie-recipes'",
                "main id='search-and-rescue'",
                "article class='ad-hoc-networks'",
            ),
            *(
                "div class='post allows-replies sponsor-none'",
                "div class='newsletter-issue'",
            ),
        )
    ),
    *(
        f"<article>{HEADLINE}{''.join(f'<div class={name}>{part}</div>' for part in parts)}</article>"
        for name in (
            "elementor-widget-container",
            "so-widget-editor",
            "textwidget",
            "kx7q",
        )
        for parts in ([FIRST + REST], [FIRST, REST])
    ),
    *(
        f"<article>{HEADLINE}{FIRST}<section id='{name}'>{REST}</section></article>"
        for name in (
            "related-work",
            "earlier-work",
            "legal-history",
            "side-effects",
            "social-life",
            "market-share",
        )
    ),
    f"<article>{HEADLINE}<p><span class='dropcap'>T</span>{ARTICLE_LINES[1][1:]}</p>{REST}</article>",
    f"<article>{HEADLINE}<p><span class='highlight'>{ARTICLE_LINES[1]}</span></p>{REST}</article>",
]
# Boilerplate inside the article, in inline elements or with names absent from the synthetic training pages.
EMBEDDED_BOILERPLATE_PAGES = [
    f"<article>{HEADLINE}{FIRST}<ins class='adsbygoogle'>{ADVERT}</ins>{REST}</article>",
    f"<article>{BODY} <ins class='adsbygoogle'>{ADVERT}</ins></article>",
    f"<article>{HEADLINE}{FIRST}<span class='inlineAd'>{ADVERT}</span>{REST}</article>",
    f"<article>{HEADLINE}{FIRST}<amp-ad><p>{ADVERT}</p></amp-ad>{REST}</article>",
    f"<article>{HEADLINE}{FIRST}<div class='advertorial-unit'><p>{ADVERT}</p></div>{REST}</article>",
    *(
        f"<article>{HEADLINE}{FIRST}{REST}<div class='{name}'><p>{comment}</p></div></article>"
        for name in ("kommentare", "leserkommentare", "commenti", "userCommentThread")
        for comment in (USER_COMMENT, "Thank you for this.")
    ),
]
# Boilerplate without a descriptive class or id, identifiable only by its tag, caption, form or data attributes.
UNMARKED_BOILERPLATE_PAGES = [
    f"<article>{HEADLINE}<aside>{f'<p>{USER_COMMENT}</p>' * 3}</aside>{FIRST}{REST}</article>",
    *(
        f"<article>{HEADLINE}{FIRST}{REST}{comments}</article>"
        for comments in (
            f"<section><h2>Comments</h2><p>{USER_COMMENT}</p><p>Thank you.</p></section>",
            f"<div class='x9f3k'><h3>Leave a reply</h3><p>{USER_COMMENT}</p></div>",
            f"<section><h3>27 reader comments</h3><article><p>{USER_COMMENT}</p></article></section>",
        )
    ),
    *(
        f"<article>{HEADLINE}{FIRST}{boilerplate}{REST}</article>"
        for boilerplate in (
            "<div><p>Advertisement</p></div>",
            f"<div class='css-k2j3'><div>Advertisement</div><p>{ADVERT}</p></div>",
            f"<div data-ad-slot='77'>{ADVERT}</div>",
            f"<div data-testid='ad-container'>{ADVERT}</div>",
            f"<p class='advert'>{ADVERT}</p>",
            "<div><p>Get the tides in your inbox.</p><form><input name='address'><button>Go</button></form></div>",
        )
    ),
]
# Article bodies with boilerplate-like class names, and sections whose id matches a boilerplate-like heading.
FALSE_POSITIVE_CASES = [
    *(
        (
            f"<article>{HEADLINE}<div class='{name}'>{FIRST}{REST}</div></article>",
            ARTICLE_LINES,
        )
        for name in ("ad-free-zone", "commentary", "sidebar-layout__main")
    ),
    *(
        (
            f"<article>{HEADLINE}{FIRST}<section id='{name}'><h2>{heading}</h2><p>{ARTICLE_LINES[3]}</p></section></article>",
            [*ARTICLE_LINES[:2], heading, ARTICLE_LINES[3]],
        )
        for name, heading in (
            ("advertising-revenue", "Advertising revenue"),
            ("cookie-factory", "The cookie factory"),
        )
    ),
]


def extract_article_text(page: str | None) -> str:
    """Return a sample page's main text from the headings and paragraphs of its single ``article`` element."""
    article_html = (page or "").partition("<article>")[2].partition("</article>")[0]
    blocks = [
        html.unescape(re.sub("<[^>]*>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article_html)
    ]
    return "\n".join(" ".join(block) for block in blocks if block)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return (extracted, expected) text pairs for each page category."""
    sample = pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet")["html"].to_pylist()
    cases = {
        "sample": [(page, extract_article_text(page)) for page in [*sample, None, ""]],
        "held out": [practice_page(seed) for seed in range(10_000, 10_400)],
    }
    bodies_by_kind = {
        "hand-written": HANDWRITTEN_PAGES,
        "misleading": MISLEADING_MARKUP_PAGES,
        "disguised": EMBEDDED_BOILERPLATE_PAGES,
        "unnamed": UNMARKED_BOILERPLATE_PAGES,
    }
    handwritten_cases = {
        kind: [(body, ARTICLE_LINES) for body in bodies]
        for kind, bodies in bodies_by_kind.items()
    }
    for kind, pairs in (
        handwritten_cases | {"look-alike": FALSE_POSITIVE_CASES}
    ).items():
        cases[kind] = [
            (f"<title>Tides &amp; moons</title><body>{body}", "\n".join(lines))
            for body, lines in pairs
        ]
    pages = [page for pairs in cases.values() for page, _ in pairs]
    data_dir = tmp_path_factory.mktemp("pages")
    table = pa.table(
        {"page_id": range(len(pages)), "url": ["/"] * len(pages), "html": pages}
    )
    pq.write_table(table, data_dir / "pages.parquet")

    rows = page_texts(spark, str(data_dir)).collect()
    assert len(rows) == len(pages) and all(row.n_chars == len(row.text) for row in rows)
    extracted = {pages[row.page_id]: row.text for row in rows}
    return {
        kind: [(extracted[page], expected) for page, expected in pairs]
        for kind, pairs in cases.items()
    }


@pytest.mark.parametrize(
    "kind",
    ["sample", "hand-written", "misleading", "disguised", "unnamed", "look-alike"],
)
def test_extracts_exact_article_text(outcomes, kind):
    assert not [
        (actual, expected) for actual, expected in outcomes[kind] if actual != expected
    ]


def test_block_precision_and_recall_on_held_out_layouts(outcomes):
    blocks = [
        (set(actual.splitlines()), set(expected.splitlines()))
        for actual, expected in outcomes["held out"]
    ]
    true_positives = sum(len(actual & expected) for actual, expected in blocks)
    assert true_positives >= 0.98 * sum(len(actual) for actual, _ in blocks)
    assert true_positives >= 0.98 * sum(len(expected) for _, expected in blocks)


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(
        pq.read_table(f"{sample_dir('sf0.001')}/pages.parquet")[:0],
        tmp_path / "pages.parquet",
    )
    assert page_texts(spark, str(tmp_path)).isEmpty()

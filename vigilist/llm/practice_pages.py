"""Synthetic pages with known main text, used to bootstrap the extractor when no labelled pages exist.

The text is random. The layout varies: semantic or generic tags, boilerplate inside and around the article,
reader comments, page builders, and different article structures. As on real sites, class names and captions can be
informative, meaningless or misleading, so the model learns how reliable each keyword is in each context.
"""

import random
import string
from collections.abc import Callable, Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each boilerplate type to its semantic tag and common class names in several languages.
_BOILERPLATE_ELEMENTS = {
    "menu": (
        "nav",
        "menu nav navbar navigation main-nav breadcrumbs pagination toolbar",
    ),
    "header": (
        "header",
        "masthead site-header topbar header banner kopfzeile cabecera",
    ),
    "footer": (
        "footer",
        "footer site-footer foot legal copyright contentinfo disclaimer",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget widget-area related related-posts related-articles recommended trending",
    ),
    "advert": (
        "div",
        "ad ads ad-slot advert advertisement adsbygoogle sponsored promo werbung anzeige publicidad",
    ),
    "notice": (
        "div",
        "cookie-notice cookie-banner cookies consent gdpr alert notice popup modal",
    ),
    "form": ("form", "newsletter subscribe signup search login respond"),
    "comments": (
        "section",
        "comments comment-list replies responses discussion commentaires comentarios kommentar",
    ),
    "share": ("div", "share sharing social social-links tags"),
}
# Common captions for some boilerplate types, in several languages.
_CAPTIONS = {
    "sidebar": "Related, Related articles, Related stories, Read more, Most read, You may also like, Mehr zum Thema",
    "advert": "Advertisement, Advertisement, Ad, Sponsored, Sponsored content, Anzeige, Publicité, Publicidad",
    "form": "Newsletter, Subscribe, Sign up, Stay informed",
    "comments": "Comments, Comments, Leave a comment, Leave a reply, Responses, Kommentare, Commentaires, Comentarios",
    "share": "Share this, Share this article, Follow us, Tags",
}
# Generic words that can be appended to a class name without changing its meaning.
_GENERIC_CLASS_NAMES = (
    "area block box container inner item list module section wrap wrapper".split()
)
# Affixes of modifier classes, which describe the page's state or topic rather than the element's role.
_STATE_PREFIXES = "category has is layout no section tag theme topic type with".split()
_STATE_SUFFIXES = "closed disabled enabled free left off on open right".split()
# Boilerplate keywords that are also common words, so they can appear in the attributes of article elements.
_AMBIGUOUS_WORDS = "alert banner discussion foot legal menu notice recommended related search share side social tags".split()
_CAPTION_WORDS = sorted(
    {
        word.strip(",")
        for captions in _CAPTIONS.values()
        for word in captions.lower().split()
    }
)
_BOILERPLATE_CLASS_NAMES = [
    name for _, names in _BOILERPLATE_ELEMENTS.values() for name in names.split()
]


class _PageGenerator:
    """Generates a single random page from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "semantic", "named", "named", "obscure"]
        )
        self._terse = self._chance(0.25)
        self._article: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, generate: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, generate: Callable[[], str], probability: float) -> str:
        return generate() if self._chance(probability) else ""

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _prose(self, max_words: int = 90) -> str:
        words = (
            self._words(1, 6)
            if self._chance(0.6 if self._terse else 0.2)
            else self._words(7, max_words)
        )
        return words + self._random.choice(
            [".", ".", ".", "?", "", " & |", " © 2020" * self._chance(0.1)]
        )

    def _dressed(self, name: str) -> str:
        """Randomly add a site prefix, generic suffix or extra class to a class name, using common separators."""
        words = (
            [self._words(1, 1)] * self._chance(0.2)
            + [name]
            + [self._random.choice(_GENERIC_CLASS_NAMES)] * self._chance(0.25)
        )
        return self._random.choice("--_").join(words) + self._maybe(
            lambda: f" {self._words(1, 1)}", 0.15
        )

    def _topic(self) -> str:
        words = [self._random.choice(_AMBIGUOUS_WORDS)] * self._chance(
            0.7
        ) + self._words(1, 2).split()
        return "-".join(words[::-1] if self._chance(0.2) else words)

    def _state(self) -> str:
        name = self._random.choice(_BOILERPLATE_CLASS_NAMES)
        prefix = self._random.choice(_STATE_PREFIXES)
        suffix = self._random.choice(_STATE_SUFFIXES)
        return self._random.choice([f" {prefix}-{name}", f" {name}-{suffix}"])

    def _box(
        self, content: str, tag: str, class_names: str, may_mislead: bool = False
    ) -> str:
        state_classes = (
            self._some(self._state, 1, 2) if may_mislead and self._chance(0.4) else ""
        )
        aria_label = (
            f' aria-label="{self._topic().replace("-", " ")}"'
            if may_mislead and self._chance(0.1)
            else ""
        )
        tag = (
            tag
            if (self._style == "semantic" and self._chance(0.85)) or tag == "form"
            else "div"
        )
        is_obfuscated = self._style == "obscure"
        if not state_classes and self._chance(
            0.2 if is_obfuscated else 0.7 * (tag not in ("div", "section"))
        ):
            return f"<{tag}{aria_label}>{content}</{tag}>"
        name = (
            self._words(1, 1)
            if is_obfuscated
            else self._dressed(self._random.choice(class_names.split()))
        )
        attribute = self._random.choices(
            ['class="{}"', 'data-testid="{}"', 'data-{}="1"'], [18, 1, 1]
        )[0]
        return f"<{tag} {attribute.format(name + state_classes)}{aria_label}>{content}</{tag}>"

    def _links(self, max_words: int = 3) -> str:
        def make_link() -> str:
            return f'<a href="/">{self._words(1, max_words)}</a>'

        if self._chance(0.7):
            return f"<ul>{self._some(lambda: f'<li>{make_link()}</li>', 2, 6)}</ul>"
        return self._random.choice(["<p>{}</p>", "{}"]).format(
            self._some(lambda: f"{make_link()} | ", 2, 6)
        )

    def _remark(self, max_words: int = 30) -> str:
        return self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "{}", '<p>{} <a href="/">more</a></p>']
        ).format(escape(self._prose(max_words)))

    def _heading(self) -> str:
        level = self._random.randint(2, 4)
        return self._maybe(lambda: f"<h{level}>{self._words(1, 4)}</h{level}>", 0.5)

    def _site_name(self) -> str:
        template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<h1><a href="/">{}</a></h1>']
        )
        return template.format(self._words(1, 3))

    def _sidebar(self) -> str:
        return (
            self._heading()
            + self._maybe(lambda: self._links(9), 0.7)
            + self._some(self._remark, 0, 2)
        )

    def _comment(self) -> str:
        author = self._maybe(lambda: f"<div><b>{self._words(1, 2)}</b></div>", 0.5)
        text = self._some(lambda: self._remark(70), 1, 2)
        return self._box(
            author + text, self._random.choice(["article", "div"]), "comment item text"
        )

    def _comments(self) -> str:
        template = self._random.choice(
            [
                "<p>{}</p>",
                "<p>{}</p>",
                "<article><p>{}</p></article>",
                "<div><p>{}</p></div>",
            ]
        )
        return self._some(
            (
                self._comment
                if self._chance(0.5)
                else lambda: template.format(escape(self._prose()))
            ),
            1,
            5,
        )

    def _captioned(self, kind: str) -> str:
        """Generate boilerplate that can be identified only by its caption."""
        caption = self._random.choice(_CAPTIONS[kind].split(", "))
        if kind == "comments" and " " not in caption:
            caption = self._random.choice(
                ["{}", "12 {}", "{} (3)", f"{self._words(1, 1)} {{}}"]
            ).format(caption)
        content = {
            "sidebar": lambda: self._links(9),
            "advert": lambda: self._maybe(
                lambda: f"<p>{escape(self._prose(30))}</p>", 0.7
            ),
            "form": lambda: f"<p>{escape(self._prose(15))}</p><form><input><button>ok</button></form>",
            "comments": self._comments,
            "share": self._links,
        }[kind]()
        tag = self._random.choice(
            ["div", "p"]
            if self._chance(0.85 if kind == "advert" else 0.1)
            else ["h2", "h3"]
        )
        html = (
            f"<{tag}>{caption}</{tag}>" * (kind != "form" or self._chance(0.5))
            + content
        )
        if (
            not content or (kind not in ("advert", "form") and tag[0] == "h")
        ) and self._chance(0.25):
            return html
        class_attribute = self._maybe(lambda: f' class="{self._words(1, 1)}"', 0.4)
        return "<{0}{1}>{2}</{0}>".format(
            self._random.choice(["div", "section"]), class_attribute, html
        )

    def _furniture(self, kind: str) -> str:
        if kind in _CAPTIONS and self._chance(0.3):
            return self._captioned(kind)
        generators = {
            "menu": self._links,
            "header": lambda: self._site_name()
            + self._maybe(self._remark, 0.3)
            + self._maybe(self._links, 0.5),
            "footer": lambda: self._maybe(self._links, 0.4)
            + self._maybe(lambda: "&copy; ", 0.5)
            + self._remark(),
            "sidebar": self._sidebar,
            "advert": self._remark,
            "notice": lambda: self._remark(50)
            + self._maybe(lambda: "<button>ok</button>", 0.5),
            "form": lambda: self._heading()
            + self._remark()
            + f"<label>{self._words(1, 2)}</label><input>",
            "comments": lambda: self._heading() + self._comments(),
            "share": self._links,
        }
        return self._box(generators[kind](), *_BOILERPLATE_ELEMENTS[kind])

    def _any_of(self, *kinds: str, probability: float) -> str:
        return "".join(
            self._furniture(kind) for kind in kinds if self._chance(probability)
        )

    def _bare_advert(self, *tags: str) -> str:
        name = self._dressed(
            self._random.choice(_BOILERPLATE_ELEMENTS["advert"][1].split())
        )
        return '<{0} class="{1}">{2}</{0}>'.format(
            self._random.choice(tags), name, escape(self._prose(20))
        )

    def _block(self, tag: str, text: str) -> str:
        words = escape(text).split(" ")
        span_template = f'<span class="{self._words(1, 1)}">{{}}</span>'
        if len(words) > 3 and self._chance(0.3):
            i = self._random.randrange(len(words))
            words[i] = self._random.choice(
                ['<a href="/">{}</a>', "<em>{}</em>", span_template]
            ).format(words[i])
        if tag == "p" and text.endswith(".") and self._chance(0.04):
            text += f" {(sentence := self._prose(20))}"
            words.append(span_template.format(escape(sentence)))
        elif tag == "p" and text.endswith(".") and self._chance(0.04):
            words.append(self._bare_advert("ins", "span"))
        elif self._chance(0.04):
            words = [span_template.format(" ".join(words))]
        self._article.append(text)
        attributes = self._maybe(
            lambda: f' id="{self._topic()}"', 0.3 if tag[0] == "h" else 0.03
        )
        attributes += self._maybe(lambda: f' data-{self._topic()}="1"', 0.02)
        return f"<{tag}{attributes}>{' '.join(words)}</{tag}>"

    def _subheading(self) -> str:
        ambiguous_titles = [
            f"{self._random.choice(_CAPTION_WORDS)} {self._words(1, 3)}",
            self._topic().replace("-", " "),
        ]
        return (
            self._random.choice(ambiguous_titles)
            if self._chance(0.5)
            else self._words(1, 6)
        )

    def _part(self, paragraph_tag: str) -> str:
        """Generate a section with a topic-based id, or a div with a site-specific class."""
        is_section = self._chance(0.7)
        title = self._subheading()
        heading = self._maybe(
            lambda: self._block("h2", title), 0.85 if is_section else 0.3
        )
        content = heading + self._some(
            lambda: self._block(paragraph_tag, self._prose()), 1, 3
        )
        if is_section:
            section_id = (
                title.replace(" ", "-")
                if heading and self._chance(0.3)
                else self._topic()
            )
            return '<{0} id="{1}">{2}</{0}>'.format(
                "section" if self._chance(0.8) else "div", section_id, content
            )
        return f'<div class="{self._dressed(self._words(1, 1))}">{content}</div>'

    def _display(self) -> str:
        """Generate a list, quotation, table or figure for the article."""

        def make_row(cell_tag: str = "td") -> str:
            return f"<tr>{self._some(lambda: self._block(cell_tag, self._words(1, 4)), 2, 3)}</tr>"

        def make_definition() -> str:
            return self._block("dt", self._words(1, 3)) + self._block(
                "dd", self._prose(20)
            )

        generators = [
            lambda: f"<dl>{self._some(make_definition, 1, 2)}</dl>",
            lambda: "<{0}>{1}</{0}>".format(
                self._random.choice(["ul", "ol"]),
                self._some(lambda: self._block("li", self._prose(20)), 2, 4),
            ),
            lambda: f"<blockquote>{self._block('p', self._prose())}</blockquote>",
            lambda: self._block(
                self._random.choice(["blockquote", "pre"]), self._prose()
            ),
            lambda: self._random.choice(
                ["<table>{}</table>", "<table><tbody>{}</tbody></table>"]
            ).format(
                self._maybe(lambda: make_row("th"), 0.5) + self._some(make_row, 1, 2)
            ),
            lambda: f"<figure><img>{self._block('figcaption', self._prose(15))}</figure>",
        ]
        return self._random.choice(generators)()

    def _passage(self, paragraph_tag: str) -> str:
        if self._chance(0.04):
            return self._block(
                self._random.choice(["h2", "h3", "h4"]), self._subheading()
            )
        if self._chance(0.03):
            return self._bare_advert("ins", "span", "p")
        if self._chance(0.11):
            kinds = (
                ["share", "form"]
                if self._style == "obscure"
                else ["advert", "advert", "sidebar", "form", "notice"]
            )
            return self._furniture(self._random.choice(kinds))
        if self._chance(0.1):
            return self._part(paragraph_tag)
        return (
            self._display()
            if self._chance(0.18)
            else self._block(paragraph_tag, self._prose())
        )

    def _story(self, headline: str) -> str:
        paragraph_tag = "div" if self._chance(0.08) else "p"
        layout = self._random.choice(
            ["flat", "flat", "flat", "wrapped", "wrapped", "sections", "built", "note"]
        )
        heading_tag = "h2" if self._chance(0.1) else "h1"
        header = self._maybe(
            lambda: self._block(heading_tag, headline), 0.4 if layout == "note" else 0.9
        )
        if self._chance(0.2):
            header = self._box(header, "header", "entry-header title")

        def make_content(max_passages: int) -> str:
            opening = self._maybe(
                lambda: self._captioned("advert"), 0.04
            ) + self._block(paragraph_tag, self._prose())
            return opening + self._some(
                lambda: self._passage(paragraph_tag), 0, max_passages
            )

        if layout == "note":
            body = make_content(0)
        elif layout == "sections":
            section_template = self._random.choice(
                ["<section>{}</section>", '<div class="part">{}</div>']
            )
            body = self._some(lambda: section_template.format(make_content(3)), 2, 4)
        elif layout == "built":
            # Page builders use widget classes for every element, including the main text.
            widget_class = f"{self._words(1, 1)}-{self._random.choice(['widget', 'widget', 'panel', 'element'])}"
            template = f'<div class="{widget_class}-{self._random.choice(_GENERIC_CLASS_NAMES)}">{{}}</div>'
            template = (
                f'<div class="{widget_class}">{template}</div>'
                if self._chance(0.4)
                else template
            )
            header = template.format(header) if self._chance(0.3) else header
            body = self._some(lambda: template.format(make_content(3)), 1, 3)
        else:
            body = make_content(2 if self._terse else 9) + self._maybe(
                lambda: self._part(paragraph_tag), 0.3
            )
            body += self._maybe(self._display, 0.15)
            if layout == "wrapped":
                body = self._box(
                    body,
                    "div",
                    "entry-content article-body inner text prose",
                    self._chance(0.4),
                )
        boilerplate = self._any_of("share", probability=0.2)
        if self._style != "obscure":
            boilerplate += self._any_of(
                "sidebar", "footer", probability=0.1
            ) + self._any_of("comments", probability=0.4)
        tag = self._random.choice(["article", "article", "main"])
        return self._box(
            header + body + boilerplate,
            tag,
            "post content story entry article",
            may_mislead=True,
        )

    def page(self) -> tuple[str, str]:
        headline = self._words(2, 10)
        title = (
            headline + self._maybe(lambda: f" - {self._words(1, 2)}", 0.4)
            if self._chance(0.85)
            else "home"
        )
        content = self._maybe(
            lambda: self._story(headline), 1 if self._style == "obscure" else 0.93
        )
        content += self._any_of(
            "advert", "sidebar", "comments", "form", probability=0.3
        )
        if self._chance(0.4):
            content = self._box(
                content,
                "main",
                "main container column",
                may_mislead=bool(self._article),
            )
        elif self._chance(0.15):
            content = (
                f"<table><tr><td>{self._links()}</td><td>{content}</td></tr></table>"
            )
        body = (
            self._any_of("notice", "header", "menu", probability=0.6)
            + self._any_of("advert", "sidebar", probability=0.35)
            + content
            + self._any_of("sidebar", "notice", probability=0.3)
            + self._any_of("footer", probability=0.9)
        )
        wrappers = (
            ["{}"] * 6
            + [f'<div class="page{self._state()}">{{}}</div>'] * 3
            + ["<form>{}</form>"]
        )
        wrapper = self._random.choice(wrappers)
        html = f"<html><head><title>{title}</title></head><body>{wrapper.format(body)}</body></html>"
        return html, "\n".join(self._article)


def practice_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    return _PageGenerator(seed).page()


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 2000) -> DataFrame:
    """Deterministically generate ``num_pages`` labelled pages (html, text)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, text = zip(*map(practice_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "text": text})

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )

"""Synthetic labelled training pages, built from placeholder text in common layouts.

Node features use the length and final character of the text but not its words, so placeholders
work as well as real text and need no manual labelling. Pages vary in how informative their markup
is: some use semantic tags, some descriptive class names, and some neither.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hourloom.llm.web.dom import CUES

# Semantic tags for each page section, and placeholder characters for main text and boilerplate.
_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "aside": ["aside"],
    "form": ["form"],
}
_MAIN, _OTHER = "m", "x"


def _wrap_in_tag(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag.split()[0]}>"


class _PageBuilder(Random):
    """Builds one random page and records its main text in `lines`."""

    def __init__(self, number: int):
        super().__init__(number)
        self.lines = []
        self._semantic = self.choice([0, 0, 0.5, 1, 1])
        self._telling = self.choice([0, 0.7, 1, 1, 1])
        self._paragraph = self.choice(["p"] * 6 + ["div", "div", "br"])
        self._length = self.choice([20, 80, 200, 300, 500])
        self._finished = self.choice([0.2, 0.9, 0.9, 1, 1])

    def _maybe(self, prob: float, *builders) -> str:
        return "".join(
            build()
            for build in self.sample(builders, len(builders))
            if self.random() < prob
        )

    def _several(self, min_count: int, max_count: int, build) -> str:
        return "".join(build() for _ in range(self.randint(min_count, max_count)))

    def _words(self, length: int, period_prob: float = 0.2, char: str = _OTHER) -> str:
        sigma = 1.0 if char == _MAIN else 0.6
        text = char * max(1, round(length * self.lognormvariate(0, sigma)))
        return text + "." * (self.random() < period_prob)

    def _box(
        self, cue: str, inner: str, is_marked: bool = False, extra_class: str = ""
    ) -> str:
        if not is_marked and self.random() >= self._telling:
            return _wrap_in_tag("div", inner)
        if cue in _TAGS and self.random() < self._semantic:
            return _wrap_in_tag(
                f'{self.choice(_TAGS[cue])} class="{extra_class}"', inner
            )
        extra_class = extra_class or self.choice(
            ["post", "content", "main", *[""] * 15]
        )
        return _wrap_in_tag(
            f'div class="{extra_class} {self.choice(CUES[cue].split())}"', inner
        )

    def _link(self, length: int = 7) -> str:
        return _wrap_in_tag("a", self._words(length))

    def _links(self, length: int = 7) -> str:
        item_template, list_template = self.choice(
            [("<li>{}</li>", "<ul>{}</ul>")] * 3
            + [
                ("{} ", "{}"),
                ("{} | ", "{}"),
                ("{}<br>", "{}"),
                ("<div>{}</div>", "{}"),
            ]
        )
        return list_template.format(
            self._several(2, 7, lambda: item_template.format(self._link(length)))
        )

    def _blurb(self, length: int = 70) -> str:
        text = self._words(length, 0.85) + self._maybe(0.25, self._link)
        return self.choice(
            [
                text,
                _wrap_in_tag("p", text),
                _wrap_in_tag("p", text),
                _wrap_in_tag("div", text),
            ]
        )

    def _caption(self) -> str:
        return _wrap_in_tag(self.choice(["h2", "h3", "h4", "div"]), self._words(12))

    def _menu(self) -> str:
        return self._box("menu", self._links())

    def _masthead(self) -> str:
        site_name = _wrap_in_tag(
            self.choice(["h1", "div", "div"]),
            self.choice([self._link, self._words])(14),
        )
        return self._box(
            "header", site_name + self._maybe(0.5, self._menu, lambda: self._blurb(40))
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._blurb() + self._maybe(0.4, self._links, self._blurb)
        )

    def _advert(self, is_marked: bool = False) -> str:
        blurb = self._blurb(self.choice([40, 70, 200]))
        return self._box(
            "advert", self.choice([blurb, blurb, self._link(40)]), is_marked
        )

    def _notice(self, is_marked: bool = False) -> str:
        inner = self._blurb(140) + self._maybe(
            0.5, lambda: "<button></button>", self._link
        )
        return self._box("notice", inner, is_marked)

    def _form(self) -> str:
        inner = self._maybe(
            0.6,
            self._caption,
            self._blurb,
            lambda: _wrap_in_tag("label", self._words(9)),
        )
        return self._box(
            "form", inner + "<input><button></button>", self.random() < 0.8
        )

    def _share(self) -> str:
        return self._box("share", self._maybe(0.3, self._caption) + self._links())

    def _related(self) -> str:
        return self._box("aside", self._maybe(0.7, self._caption) + self._links(35))

    def _sidebar(self, is_marked: bool = False) -> str:
        teaser_tag = (
            "article" if self.random() < self._semantic * self._telling / 2 else "div"
        )

        def build_teasers() -> str:
            return self._several(
                1,
                4,
                lambda: _wrap_in_tag(
                    teaser_tag, _wrap_in_tag("h3", self._link(30)) + build_summary()
                ),
            )

        def build_summary() -> str:
            return self._blurb(self.choice([70, 200]))

        inner = (
            self._maybe(0.5, build_teasers, build_summary, self._links)
            or build_summary()
        )
        return self._box("aside", self._maybe(0.7, self._caption) + inner, is_marked)

    def _comments(self, is_marked: bool = False) -> str:
        comment_tag = self.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        comment_tag += ' class="comment"' * (self.random() < 0.7 * self._telling)
        body_tag = self.choice(
            ["p", "p", "div", 'div class="text"' if self._telling else "p"]
        )
        author_template = self.choice(
            ["<div>{}</div>", "<p><a>{}</a></p>", "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        length = self.choice([50, 150, 400])
        reply_link = self._maybe(0.4, self._link)

        def build_comment() -> str:
            body = self._several(
                1, 2, lambda: _wrap_in_tag(body_tag, self._words(length, 0.85))
            )
            return _wrap_in_tag(
                comment_tag, author_template.format(self._words(12)) + body + reply_link
            )

        thread = self._several(1, 7, build_comment)
        thread = _wrap_in_tag("ol", thread) if comment_tag.startswith("li") else thread
        inner = self._maybe(0.7, self._caption) + thread + self._maybe(0.3, self._form)
        return self._box("comments", inner, is_marked)

    def _line(self, tag: str, length: int, period_prob: float = 0.3) -> str:
        self.lines.append(text := self._words(length, period_prob, _MAIN))
        if self.random() < 0.2:
            link_end = self.choice(
                [self.randint(3, 40)] * 4 + [self.randint(0, len(text))]
            )
            text = _wrap_in_tag("a", text[:link_end]) + text[link_end:]
        return f"{text}<br>" if tag == "br" else _wrap_in_tag(tag, text)

    def _insert(self) -> str:
        def build_row() -> str:
            return _wrap_in_tag("tr", self._several(2, 3, lambda: self._line("td", 12)))

        length = self.choice([15, 60, self._length])
        builders = [
            lambda: self._line(self.choice(["h2", "h3"]), 30),
            lambda: self._line(self.choice(["h2", "h3"]), 30),
            lambda: _wrap_in_tag(
                "ul", self._several(1, 5, lambda: self._line("li", length, 0.6))
            ),
            lambda: _wrap_in_tag("blockquote", self._line("p", length, 0.9)),
            lambda: self._line(self.choice(["pre", "blockquote"]), length, 0.6),
            lambda: _wrap_in_tag("table", self._several(1, 3, build_row)),
            lambda: _wrap_in_tag("figure", self._line("figcaption", 40)),
            lambda: self._advert(is_marked=True),
            lambda: self._box("advert", self._link(50)),
            self.choice([self._share, self._related, self._form]),
            lambda: self.choice([self._notice, self._sidebar])(is_marked=True),
        ]
        return self.choice(builders)()

    def _passage(self) -> str:
        insert_prob = self.choice([0, 0.2, 0.4])
        return self._several(
            1,
            self.choice([1, 3, 6, 12, 24]),
            lambda: self._line(self._paragraph, self._length, self._finished)
            + self._maybe(insert_prob, self._insert),
        )

    def _article(self) -> str:
        title = self._maybe(
            0.9, lambda: self._line(self.choice(["h1"] * 5 + ["h2"]), 40)
        )
        title = self._box("header", title) if self.random() < 0.2 else title
        body = self.choice(
            [self._passage] * 3
            + [lambda: self._box("content", self._passage())] * 2
            + [
                lambda: self._several(
                    2, 3, lambda: _wrap_in_tag("section", self._passage())
                )
            ]
        )()
        trailing_html = self._maybe(
            0.1, self._share, self._related, lambda: self._comments(is_marked=True)
        )
        trailing_html += self._maybe(
            0.1, lambda: self._box("footer", self._blurb(), is_marked=True)
        )
        # An article's CSS classes often include its topics, which can collide with any section cue.
        topic = self._maybe(0.1, lambda: self.choice(list(CUES)))
        is_marked = self.random() < 0.3
        if self.random() < 0.1:
            return _wrap_in_tag(
                "div", title + self._box("article", body + trailing_html, is_marked)
            )
        return self._box(
            "article", title + body + trailing_html, is_marked, topic if title else ""
        )

    def _arranged(self, top: str, columns: list[str], bottom: str) -> str:
        layout = self.choice(["flat"] * 3 + ["columns"] * 4 + ["table", "rows"])
        body_row = _wrap_in_tag(
            "tr", "".join(_wrap_in_tag("td", cell) for cell in columns if cell)
        )
        if layout == "rows":
            header_row, footer_row = (
                _wrap_in_tag(
                    "tr",
                    _wrap_in_tag(
                        "td", self.choice([section, self._words(length, 0.5)])
                    ),
                )
                for section, length in ((top, 20), (bottom, 70))
            )
            return _wrap_in_tag("table", header_row + body_row + footer_row)
        if layout == "table":
            return top + _wrap_in_tag("table", body_row) + bottom
        if layout == "columns":
            columns[1] = self._box(self.choice(["article", "content"]), columns[1])
            return (
                top
                + self.choice(["{}", "<div>{}</div>"]).format("".join(columns))
                + bottom
            )
        return top + "".join(columns) + bottom

    def html(self) -> str:
        """Render a page with an article and random boilerplate, occasionally omitting the article."""
        boilerplate_prob = self.choice([0, 0.15, 0.3, 0.5, 0.5, 0.5, 0.8, 0.8])
        if self.random() < 0.03:
            cue = self.choice(
                ["advert", "notice", "footer", "comments", "menu", "header"]
            )
            return self._box(cue, self._blurb(self.choice([10, 70])), is_marked=True)
        if not boilerplate_prob:
            return self.choice([self._article, self._passage])()
        middle = self._maybe(boilerplate_prob / 2, self._menu, self._advert)
        middle += self._maybe(0.9, self._article) or self._box("article", "")
        middle += self._maybe(
            boilerplate_prob * 0.7, self._comments, self._related, self._advert
        )
        left = self._maybe(boilerplate_prob / 3, self._sidebar, self._menu)
        top = self._maybe(
            boilerplate_prob, self._masthead, self._menu, self._advert, self._notice
        )
        bottom = self._maybe(boilerplate_prob / 3, self._form, self._notice)
        bottom += self._maybe(boilerplate_prob * 2, self._footer)
        page = self._arranged(
            top, [left, middle, self._maybe(boilerplate_prob, self._sidebar)], bottom
        )
        # Some sites wrap the whole page in a form, or in a container with a sidebar class name.
        wrapper = self.choice(
            [""] * 12 + ["div"] * 6 + ["form", 'div class="has-sidebar"']
        )
        return _wrap_in_tag(wrapper, page) if wrapper else page


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 2200) -> DataFrame:
    """Generate pages as `html` with their main `text`, deterministically for a given `n_pages`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [_PageBuilder(seed) for seed in batch["id"].to_pylist()]
            html = [page.html() for page in pages]
            yield pa.record_batch(
                {"html": html, "text": ["\n".join(page.lines) for page in pages]}
            )

    return spark.range(n_pages).mapInArrow(generate_batches, "html string, text string")

"""Synthetic annotated pages in common site layouts, used to train the extractor when a crawl has no labels.

The extractor's features depend on structure and text length, never on the words, so the pages use placeholder text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched
from random import Random

from wakelens.llm.cues import TOKENS_BY_CUE, Cue

ANNOTATION_ATTRIBUTE = "data-main"

_MAIN = f'{ANNOTATION_ATTRIBUTE}="1"'
_OTHER = f'{ANNOTATION_ATTRIBUTE}="0"'
_NEUTRAL_NAMES = "box row col inner wrap wrapper container page layout grid block section c1 x7 has-sidebar".split()
_CONTENT_NAMES = "content|main|post|entry-content|article-body|story|main-content|post text|articleBody".split(
    "|"
)


def generate_annotated_pages(n_pages: int, seed: int = 0) -> list[str]:
    """Generate pages where ``data-main="1"`` marks the article and ``data-main="0"`` marks boilerplate within it."""
    return [
        _SiteTemplate(Random(f"{seed}/{page_index}")).page()
        for page_index in range(n_pages)
    ]


def _render_element(tag: str, content: str, *attributes: str) -> str:
    return f"<{' '.join([tag, *attributes])}>{content}</{tag}>"


class _SiteTemplate:
    """Random page generator with one markup style: semantic HTML5 ``tags``, class ``names``, or ``bare`` containers."""

    def __init__(self, rng: Random):
        self._random = rng
        self._habit = rng.choices(["tags", "names", "bare"], [5, 3, 3])[0]

    def page(self) -> str:
        main_column = self._article()
        if main_column.startswith("<article") and self._chance(0.25):
            main_column += self._unnamed_comments("div")
        main_column += self._some(0.3, self._links, self._comments, self._notice)
        if "<h1" in main_column and self._chance(0.15):
            main_column += _render_element("section", self._repeat(1, 4, self._teaser))
        if "<h1" in main_column and self._habit == "tags" and self._chance(0.15):
            main_column = _render_element(
                "div",
                main_column,
                f'class="{self._pick(*TOKENS_BY_CUE[Cue.FURNITURE_TOKEN])}-layout"',
            )
        if self._habit != "bare" and self._chance(0.4):
            main_column = (
                _render_element("main", main_column)
                if self._habit == "tags"
                else self._named_content(main_column)
            )
        sections = [self._wrapped(main_column), self._some(0.5, self._sidebar)]
        if self._habit == "tags":
            sections += [
                _render_element("div", self._remark())
                for _ in range(2)
                if self._chance(0.2)
            ]
        self._random.shuffle(sections)
        header = self._some(0.6, self._masthead, self._menu) + self._some(
            0.4, self._notice, self._notice
        )
        body = self._wrapped(
            header
            + self._wrapped("".join(sections))
            + self._some(0.6, self._notice, self._footer)
        )
        return (
            _render_element("form", body)
            if self._habit != "tags" and self._chance(0.05)
            else body
        )

    def _article(self) -> str:
        headline = (
            _render_element(self._pick("h1", "h1", "h1", "h2"), self._words(1, 12))
            if self._chance(0.85)
            else ""
        )
        # Without markup cues, an article can only be identified by its length.
        has_no_cues = self._habit == "bare" and "<h1" not in headline
        n_blocks = (
            self._pick(6, 9, 14) if has_no_cues else self._pick(0, 0, 1, 2, 4, 7, 25)
        )
        builders = [
            self._paragraph,
            self._subheading,
            self._listing,
            self._quote,
            self._loose_text,
            self._inset,
        ]
        selected_builders = [
            self._paragraph,
            *self._random.choices(builders, [14, 2, 1, 1, 1, 2], k=n_blocks),
        ]
        body = self._in_sections(
            [build() for build in selected_builders], 0 if has_no_cues else 0.25
        )
        if self._chance(0.1):
            body = (
                body.replace("<p>", "<div>")
                .replace("<p ", "<div ")
                .replace("</p>", "</div>")
            )
        if self._habit == "bare":
            return self._box(
                headline + (self._box(body) if self._chance(0.2) else body), _MAIN
            )
        if self._chance(0.3):
            body = (
                self._named_content(body)
                if self._chance(0.5)
                else _render_element("section", body)
            )
        if self._chance(0.25):
            headline = self._pick(
                _render_element("header", headline),
                _render_element("div", headline, 'class="entry-header"'),
            )
        content = (
            headline
            + body
            + self._some(0.12, self._links, self._footer, self._comments, self._form)
        )
        if self._habit == "tags" and "<p>" in body and self._chance(0.12):
            return _render_element(
                "article", content + self._unnamed_comments("article"), _MAIN
            )
        if self._habit == "tags":
            return _render_element(
                self._pick("article", "article", "article", "main"), content, _MAIN
            )
        return (
            self._box(content, _MAIN)
            if self._chance(0.4)
            else self._named_content(content, _MAIN)
        )

    def _in_sections(self, blocks: list[str], probability: float) -> str:
        """Concatenate the blocks or, with the given probability, group them in containers with optional insets between."""
        if not self._chance(probability):
            return "".join(blocks)
        tag = self._pick("section", "div")
        groups = batched(blocks, self._pick(1, 1, 2, 4))
        return "".join(
            _render_element(tag, "".join(group)) + self._some(0.3, self._inset)
            for group in groups
        )

    def _paragraph(self) -> str:
        inline_template = self._pick(
            '<a href="/">{}</a>',
            '<span class="x7">{}</span>',
            '<a class="c1" href="/">{}</a>',
        )
        if self._chance(0.1):
            inline_template = _render_element(
                "span", "{}", self._pick('class="ad"', "hidden"), _OTHER
            )
        suffix = (
            f" {inline_template.format(self._words(1, 5))} {self._words(1, 30)}"
            if self._chance(0.2)
            else ""
        )
        return _render_element(
            "p", self._words(*self._pick((1, 8), (8, 90), (20, 90), (40, 900))) + suffix
        )

    def _subheading(self) -> str:
        return _render_element(self._pick("h2", "h3"), self._words(1, 7))

    def _listing(self) -> str:
        if self._chance(0.6):
            return _render_element(
                "ul",
                self._repeat(2, 5, lambda: _render_element("li", self._words(1, 20))),
            )
        return _render_element(
            "table",
            self._repeat(
                1, 3, lambda: f"<tr><td>{self._words(1, 4)}<td>{self._words(1, 9)}"
            ),
        )

    def _quote(self) -> str:
        code_template = self._pick(
            "<pre>{0}</pre>",
            '<pre><code class="c1">{0} <span class="x7">{0}</span></code></pre>',
        )
        template = self._pick(
            "<blockquote><p>{0}</p></blockquote>",
            code_template,
            "<figure><figcaption>{0}</figure>",
        )
        return template.format(self._words(3, 50))

    def _loose_text(self) -> str:
        return self._pick("{}<br>", "<div>{}</div>").format(self._words(2, 120))

    def _masthead(self) -> str:
        site_name = self._pick(
            "<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>", "{}"
        ).format(self._words(1, 4))
        content = site_name + self._some(
            0.3,
            lambda: _render_element("p", self._words(3, 25)),
            self._menu,
            self._form,
        )
        return self._furniture("header", Cue.HEADER_TOKEN, content)

    def _menu(self) -> str:
        return self._furniture("nav", Cue.FURNITURE_TOKEN, self._link_list(3))

    def _links(self) -> str:
        return self._furniture(
            "aside",
            Cue.FURNITURE_TOKEN,
            self._some(0.5, self._subheading) + self._link_list(9),
        )

    def _link_list(self, max_words: int = 2) -> str:
        list_template, item_template = self._pick(
            ("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")
        )
        return list_template.format(
            self._repeat(
                2,
                7,
                lambda: item_template.format(
                    f'<a href="/">{self._words(1, max_words)}</a>'
                ),
            )
        )

    def _sidebar(self) -> str:
        content = self._link_list(6) + self._some(0.4, self._remark, self._teaser)
        return self._furniture("aside", Cue.FURNITURE_TOKEN, content)

    def _teaser(self) -> str:
        heading = _render_element("h3", f'<a href="/">{self._words(2, 9)}</a>')
        return _render_element(
            "article" if self._habit == "tags" else "div", heading + self._remark()
        )

    def _footer(self) -> str:
        return self._furniture(
            "footer",
            Cue.FURNITURE_TOKEN,
            self._remark() + self._some(0.3, self._link_list),
        )

    def _notice(self) -> str:
        return (
            self._box(self._remark(), _OTHER)
            if self._habit == "bare" and self._chance(0.8)
            else self._inset()
        )

    def _inset(self) -> str:
        """Generate boilerplate that can appear between paragraphs: an advert, notice, form or hidden element."""
        cue = self._pick(Cue.FURNITURE_TOKEN, Cue.ADVERT_TOKEN)
        cue_attribute = (
            f'{self._pick("class", "id")}="{self._pick(*TOKENS_BY_CUE[cue])}"'
        )
        tag, attribute = self._pick(
            *[("div", cue_attribute)] * 4,
            ("p", cue_attribute),
            ("aside", ""),
            ("div", "hidden"),
        )
        content = self._words(1, 40) if tag == "p" else self._remark()
        return (
            self._form()
            if self._chance(0.15)
            else _render_element(tag, content, attribute, _OTHER)
        )

    def _form(self) -> str:
        return _render_element(
            "form",
            self._some(0.7, self._remark)
            + _render_element("button", self._words(1, 2)),
            _OTHER,
        )

    def _comments(self) -> str:
        if self._habit == "bare":
            thread = self._repeat(1, 5, lambda: self._box(self._comment()))
            return self._box(self._some(0.5, self._subheading) + thread, _OTHER)
        tag = self._pick("div", "li", "article")
        class_attribute = self._pick('class="comment"', "")
        thread = self._repeat(
            1, 4, lambda: _render_element(tag, self._comment(), class_attribute, _OTHER)
        )
        if class_attribute and self._chance(0.3):
            return thread
        id_attribute = f'id="{self._pick(*TOKENS_BY_CUE[Cue.COMMENT_TOKEN])}"'
        return _render_element(
            "section", self._some(0.5, self._subheading) + thread, id_attribute, _OTHER
        )

    def _unnamed_comments(self, tag: str) -> str:
        """Generate comments identifiable only by position: next to an ``article``, or as articles nested in it."""
        thread = self._repeat(
            1,
            5,
            lambda: _render_element(
                tag, self._words(1, 3) + _render_element("p", self._words(4, 150))
            ),
        )
        return _render_element(
            self._pick("section", "div"),
            self._some(0.6, self._subheading) + thread,
            _OTHER,
        )

    def _comment(self) -> str:
        author = self._pick("", "{}", '<a href="/">{}</a>', "<div>{}</div>").format(
            self._words(1, 4)
        )
        if self._habit == "bare":
            return author + _render_element("p", self._words(4, 70))
        body = self._repeat(1, 2, self._paragraph)
        return author + (self._named_content(body) if self._chance(0.2) else body)

    def _remark(self) -> str:
        words = self._words(2, 35 if self._habit == "bare" else 150)
        return self._pick("{}", "<p>{}</p>", '{} <a href="/">more</a>').format(words)

    def _furniture(self, tag: str, cue: Cue, content: str) -> str:
        if self._habit == "bare":
            return self._box(content, _OTHER)
        if self._chance(0.8 if self._habit == "tags" else 0.2):
            return _render_element(tag, content, _OTHER)
        return _render_element(
            "div", content, f'class="{self._pick(*TOKENS_BY_CUE[cue])}"', _OTHER
        )

    def _named_content(self, content: str, *attributes: str) -> str:
        return _render_element(
            "div", content, f'class="{self._pick(*_CONTENT_NAMES)}"', *attributes
        )

    def _box(self, content: str, *attributes: str) -> str:
        return _render_element(
            "div", content, f'class="{self._pick(*_NEUTRAL_NAMES)}"', *attributes
        )

    def _wrapped(self, content: str) -> str:
        while self._chance(0.3):
            content = self._box(content)
        return content

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _repeat(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(["x" * self._random.randint(2, 8)] * n_words)

    def _pick[T](self, *choices: T) -> T:
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

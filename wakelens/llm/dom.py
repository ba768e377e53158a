"""Parse HTML into a flattened tree of element and text nodes in one linear pass, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

TEXT = "#text"
ROOT = "#root"

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    "option": ("option",),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Matches a tag, comment or declaration, any of which may be truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id\s*=|role|hidden|style|data-", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a start tag's raw attribute string into lowercase names and values."""
    return {
        name: "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


class Page:
    """DOM nodes in document order, stored as parallel lists. Node ``i``'s subtree spans ``range(i, ends[i])``.

    Scripts, styles, comments and the title are skipped, as are inline elements without a relevant attribute.
    """

    def __init__(self, html: str):
        self.tags = [ROOT]
        self.attributes = [""]
        self.parents = [0]
        self.ends = [1]
        self._pieces, self.linked_chars = [[]], [0]
        self._open, self._open_tags = [0], Counter()
        self._in_link = False
        self._after_gap = False
        self._last_run = []

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if position < markup.start():
                self._text(html[position : markup.start()])
            closing, tag, raw_attrs = markup.groups("")
            position, tag = markup.end(), tag.lower()
            if closing:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS:
                position = (
                    position
                    if raw_attrs.endswith("/")
                    else _END_TAG_PATTERNS[tag].search(html, position).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, raw_attrs)
        self._text(html[position:])
        while self._open:
            self._close()
        self.texts = ["".join(fragments) for fragments in self._pieces]

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            if not (
                self._open_tags[tag] or _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attrs)
            ):
                return
        else:
            self._after_gap = True
            if tag not in _VOID_TAGS:
                self._end_implied_by(tag)
        if tag not in _VOID_TAGS and not (
            raw_attrs.endswith("/") and (tag == "svg" or self._open_tags["svg"])
        ):
            self._add(tag, raw_attrs)
            self._open.append(len(self.tags) - 1)
            self._open_tags[tag] += 1

    def _end_implied_by(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._end("p")
        while self.tags[self._open[-1]] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()

    def _end(self, tag: str) -> None:
        self._after_gap |= tag not in INLINE_TAGS
        self._in_link &= tag in INLINE_TAGS and tag != "a"
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        node = self._open.pop()
        self.ends[node] = len(self.tags)
        self._open_tags[self.tags[node]] -= 1
        return self.tags[node]

    def _text(self, raw_text: str) -> None:
        text = (
            unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if not text or text.isspace():
            self._after_gap |= bool(text)
            return
        if self.tags[-1] != TEXT or self.parents[-1] != self._open[-1]:
            self._add(TEXT, "")
        if self._after_gap:
            # Add the separator to both adjacent text nodes, since either may be dropped later.
            self._last_run.append(" ")
            self._pieces[-1].append(" ")
        self._last_run = self._pieces[-1]
        self._last_run.append(text)
        self.linked_chars[-1] += self._in_link * len(text)
        self._after_gap = False

    def _add(self, tag: str, raw_attrs: str) -> None:
        self.tags.append(tag)
        self.attributes.append(raw_attrs)
        self.parents.append(self._open[-1])
        self.ends.append(len(self.tags))
        self._pieces.append([])
        self.linked_chars.append(0)

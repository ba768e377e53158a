"""Derive cues about an element's role in a page from its tag and attribute tokens."""

from __future__ import annotations

import re
from enum import IntFlag, auto
from functools import lru_cache

from wakelens.llm.dom import HEADING_TAGS, INLINE_TAGS, TEXT, attributes


class Cue(IntFlag):
    """Binary features of an element. The boosted trees learn the importance of each."""

    TEXT_RUN = auto()
    PHRASE = auto()
    CODE = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    SUBHEADING = auto()
    LISTING = auto()
    ARTICLE_TAG = auto()
    MAIN_TAG = auto()
    HEADER_TAG = auto()
    FORM_TAG = auto()
    FURNITURE_TAG = auto()
    HIDDEN = auto()
    CONTENT_TOKEN = auto()
    HEADER_TOKEN = auto()
    FURNITURE_TOKEN = auto()
    ADVERT_TOKEN = auto()
    COMMENT_TOKEN = auto()


# HTML tags, grouped by cue.
_TAGS_BY_CUE = {
    Cue.TEXT_RUN: [TEXT],
    Cue.PHRASE: INLINE_TAGS,
    Cue.CODE: ["pre", "code"],
    Cue.PARAGRAPH: ["p", "blockquote", "pre"],
    Cue.HEADLINE: HEADING_TAGS[:1],
    Cue.SUBHEADING: HEADING_TAGS[1:],
    Cue.LISTING: "ul ol li dl dt dd table tbody tr td th".split(),
    Cue.ARTICLE_TAG: ["article"],
    Cue.MAIN_TAG: ["main"],
    Cue.HEADER_TAG: ["header"],
    Cue.FORM_TAG: ["form"],
    Cue.FURNITURE_TAG: (
        "nav menu footer aside dialog button select label svg template video audio canvas object"
    ).split(),
}
# Common tokens in class, id and role attributes, grouped by cue.
TOKENS_BY_CUE = {
    Cue.CONTENT_TOKEN: "article body content entry main post prose story text".split(),
    Cue.HEADER_TOKEN: "header masthead hdr topbar".split(),
    Cue.FURNITURE_TOKEN: (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search skip"
        " footer foot ftr contentinfo copyright legal sidebar side aside rail widget widgets complementary"
        " related recommended popular trending teaser teasers tags share sharing social"
        " notice notices notification announcement cookie cookies consent gdpr alert banner modal popup overlay"
        " dialog disclaimer newsletter subscribe subscription paywall signup signin login"
    ).split(),
    Cue.ADVERT_TOKEN: (
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion"
    ).split(),
    Cue.COMMENT_TOKEN: "comment comments reply replies respond responses discussion disqus".split(),
}
# Tokens that have no cue but often form compounds with those above, as in "topnav" or "commentbox".
NEUTRAL_TOKENS = (
    "top bottom left right sub site page global user reader"
    " area bar block box col column container form item links list panel section slot thread unit wrap wrapper"
).split()

_CUE_BY_TOKEN = dict.fromkeys(NEUTRAL_TOKENS, 0) | {
    token: cue for cue, tokens in TOKENS_BY_CUE.items() for token in tokens
}
_COMPOUND_TOKEN_PATTERN = re.compile(
    "({0})({0})({0})?".format("|".join(sorted(_CUE_BY_TOKEN, key=len, reverse=True)))
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Modifier classes such as "has-sidebar" or "tag-social" describe a node's state or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@lru_cache(maxsize=4096)
def cues_of(tag: str, raw_attrs: str) -> int:
    """Return an element's cue bitmask, given its tag and raw attribute string."""
    attrs = attributes(_CAMEL_CASE_BOUNDARY.sub("-", raw_attrs)) if raw_attrs else {}
    if "id" in attrs and _is_slug(tag, attrs["id"]):
        del attrs["id"]
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs)
    )
    cues = {cue for cue, tags in _TAGS_BY_CUE.items() if tag in tags} | {
        _CUE_BY_TOKEN.get(token, 0) for token in _tokenise_names(names)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        cues.add(Cue.HIDDEN)
    return int(sum(cues))


def _tokenise_names(names: str) -> list[str]:
    """Tokenise names. Compounds are split only if every part is a known token, so "address" does not yield "ad"."""
    tokens = []
    for word in re.findall("[a-z]+", names):
        compound = word not in _CUE_BY_TOKEN and _COMPOUND_TOKEN_PATTERN.fullmatch(word)
        tokens += filter(None, compound.groups()) if compound else [word]
    return tokens


def _is_slug(tag: str, element_id: str) -> bool:
    """Return whether the id looks like a heading's anchor slug, such as "social-life-of-bees"."""
    n_unknown = sum(token not in _CUE_BY_TOKEN for token in _tokenise_names(element_id))
    return (
        n_unknown >= 1 if tag in HEADING_TAGS else tag == "section" and n_unknown >= 2
    )

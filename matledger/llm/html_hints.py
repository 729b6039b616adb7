"""Derive content and boilerplate hints from an element's tag, attributes and caption."""

from __future__ import annotations

import re

_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "menu", "nav")
_HINT_TAGS = frozenset(
    (
        *_BOILERPLATE_TAGS,
        "article",
        "blockquote",
        "figure",
        "header",
        "li",
        "main",
        "table",
    )
)
# Keywords found in class names, ids and ARIA roles, grouped by the kind of element they indicate.
_BOILERPLATE_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising anzeige banner promo publicidad"
    " publicite sponsor sponsored werbung",
    "comment": "comentario comentarios comment commentaire commentaires comments discussion disqus"
    " kommentar kommentare replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup"
    " subscribe",
    "sidebar": "aside complementary side sidebar",
    "teaser": "popular recommended related share sharing social teaser trending widget",
}
_OTHER_KEYWORDS = {
    "content": "article body content entry main post story text",
    "header": "head header masthead top",
}
# Templates for compound names that contain a keyword, such as "sitenav" or "adslot".
_COMPOUND_TEMPLATES = (
    "main{} page{} site{} user{} {}area {}box {}list {}slot {}wrap {}wrapper {}".split()
)
# Visible captions that introduce boilerplate sections.
_CAPTION_PATTERNS_BY_KIND = {
    "advert": r"advertisements?|anzeige|publicidad|publicité|sponsored(?: content)?|werbung",
    "comment": r"(?:\d+ |reader )?(?:comentarios|commentaires|comments?|kommentare|replies)"
    r"(?: \(\d+\))?|leave a (?:comment|reply)",
    "teaser": r"most (?:popular|read)|related (?:articles|posts|stories)|you may also like",
}

LANDMARK_HINTS = frozenset({"in:article", "in:main"})
CONTENT_HINT = "named:content"
BOILERPLATE_HINTS = frozenset(
    [
        *(f"in:{tag}" for tag in _BOILERPLATE_TAGS),
        *(f"named:{kind}" for kind in _BOILERPLATE_KEYWORDS),
    ]
)

_HINT_BY_KEYWORD = {
    template.format(keyword): f"named:{kind}"
    for template in _COMPOUND_TEMPLATES
    for kind, keywords in (_BOILERPLATE_KEYWORDS | _OTHER_KEYWORDS).items()
    for keyword in keywords.split()
}
_CAPTION_PATTERN = re.compile(
    "|".join(
        f"(?P<{kind}>{pattern}):?"
        for kind, pattern in _CAPTION_PATTERNS_BY_KIND.items()
    ),
    re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Skip modifier names such as "has-ads" or "tag-social", which do not describe the element itself.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def parse_tag_hints(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return the hints for an opening tag and whether its attributes hide the element."""
    hints = {f"in:{tag}"} if tag in _HINT_TAGS else set()
    # Attributes on links and page-level elements carry no signal about individual blocks.
    if not attributes or tag in ("a", "body", "html"):
        return hints, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    hints |= {
        _HINT_BY_KEYWORD[token]
        for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        if token in _HINT_BY_KEYWORD
    }
    hints |= LANDMARK_HINTS & {f"in:{attrs.get('role')}"}
    return hints, "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def parse_caption_hint(text: str) -> str | None:
    """Return a hint if the entire text is a boilerplate caption such as "3 comments", else None."""
    match = _CAPTION_PATTERN.fullmatch(text)
    return match and f"named:{match.lastgroup}"

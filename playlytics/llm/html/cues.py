"""Bit flags for the role an element's tag and attribute tokens suggest, used as model features."""

import re
from functools import lru_cache

# Cue name -> (matching tags, matching tokens in a class, id or role attribute).
_CUES = {
    "article": ("article", "article entry post story hentry prose"),
    "main": ("main", "main content body text primary"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb crumb pagination pager "
        "toc tags toolbar skip",
    ),
    "header": ("header", "header masthead topbar hdr logo brand"),
    "footer": (
        "footer",
        "footer foot ftr colophon copyright contentinfo legal imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget complementary related recommended popular trending teaser "
        "share sharing social",
    ),
    "notice": (
        "dialog",
        "notice cookie consent gdpr alert modal popup overlay dialog "
        "disclaimer paywall announcement",
    ),
    "advert": (
        "",
        "ad advert advertisement advertising sponsor sponsored promo promotion banner",
    ),
    "form": ("form fieldset", "form search newsletter subscribe signup login"),
    "comment": ("", "comment reply replies respond response discussion feedback"),
    "title": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
    "paragraph": ("p blockquote pre", ""),
    "list": ("ul ol dl li dt dd", ""),
    "table": ("table tr td th", ""),
}

CUE_BITS = {name: 1 << index for index, name in enumerate(_CUES)}
CONTENT_CUES = CUE_BITS["article"] | CUE_BITS["main"]
CLUTTER_CUES = sum(
    CUE_BITS[name]
    for name in "menu header footer sidebar notice advert form comment".split()
)
HIDDEN = 1 << len(_CUES)

_CUE_BY_TAG = {
    tag: CUE_BITS[name] for name, (tags, _) in _CUES.items() for tag in tags.split()
}
_CUE_BY_WORD = {
    word: CUE_BITS[name] for name, (_, words) in _CUES.items() for word in words.split()
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(4096)
def cues_of(tag: str, attributes: str) -> int:
    """Return an element's cue bitmask from its tag name and raw attribute string."""
    cues = _CUE_BY_TAG.get(tag, 0)
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _TOKEN.findall(value)):
                cues |= _CUE_BY_WORD.get(word) or _CUE_BY_WORD.get(
                    word.removesuffix("s"), 0
                )
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            cues |= HIDDEN
    return cues

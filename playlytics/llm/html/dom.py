"""Parse a batch of pages into a forest of block-level DOM trees stored in flat lists."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from playlytics.llm.html.cues import HIDDEN, cues_of

# Tags grouped by their layout and parsing rules in the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body thead tbody tfoot".split())
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_AUTO_CLOSED_TAGS = dict.fromkeys(_HEADINGS, ("p", *_HEADINGS)) | {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Forest:
    """DOM trees with one node per page, block element and text run, in document order.

    Node attributes are stored in parallel lists. Only text nodes have a ``text``, and they are
    always leaves. Anything a browser would not render as prose, such as scripts, controls and
    hidden elements, is omitted.
    """

    def __init__(self, pages: Iterable[str]):
        self.parents: list[int] = []
        self.cues: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.tags: list[int] = []
        self.roots = [_PageParser(self).read(page) for page in pages]

    def add(self, parent: int, cues: int, text: str = "", link_chars: int = 0) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.tags.append(0)
        return len(self.parents) - 1


class _OpenElement(NamedTuple):
    tag: str
    block_depth: int
    node: int
    cues: int
    in_link: bool


class _PageParser:
    """Linear-time page parser that handles missing and unmatched end tags much like a browser."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._stack = [_OpenElement("", 0, forest.add(-1, 0), 0, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._run_cues, self._run_link_chars = -1, 0

    def read(self, page: str) -> int:
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            (is_end_tag, name, attributes), pos = markup.groups(), markup.end()
            tag = name.lower() if name else "html"
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                if not attributes.endswith("/"):
                    pos = _RAW_TEXT_ENDS[tag].search(page, pos).end()
            elif tag not in _IMPLIED_TAGS:
                self._start(tag, attributes)
        self._text(page[pos:])
        self._end_run()
        return self._stack[0].node

    def _text(self, raw: str) -> None:
        parent = self._stack[-1]
        if parent.cues & HIDDEN:
            return
        # Truncate: int() rejects very long numbers, and eight digits are out of range anyway.
        text = (
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._run.append(text)
        if text and not text.isspace():
            self._run_cues &= parent.cues
            self._run_link_chars += len(text) * parent.in_link

    def _start(self, tag: str, attributes: str) -> None:
        stack, forest = self._stack, self._forest
        forest.tags[stack[-1].node] += 1
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            if tag == "br":
                self._text(" ")
            elif tag == "hr":
                self._end_run()
            return
        if tag in _BLOCK_TAGS:
            while stack[stack[-1].block_depth].tag in _AUTO_CLOSED_TAGS.get(
                tag, ("p",)
            ):
                self._close(stack[-1].block_depth)
        elif tag == "a":
            self._end(tag)
        _, block_depth, node, outer_cues, in_link = stack[-1]
        cues = (
            HIDDEN
            if tag in _NON_PROSE_TAGS
            else cues_of(tag, attributes) | (outer_cues & HIDDEN)
        )
        if tag not in _BLOCK_TAGS:
            cues |= outer_cues
        else:
            block_depth = len(stack)
            if not cues & HIDDEN:
                self._end_run()
                node = forest.add(node, cues)
        self._depths[tag].append(len(stack))
        stack.append(_OpenElement(tag, block_depth, node, cues, in_link or tag == "a"))

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if depths and (
            tag in _BLOCK_TAGS or self._stack[depths[-1]].node == self._stack[-1].node
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        if self._stack[depth - 1].node != self._stack[-1].node:
            self._end_run()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._run_link_chars, len(text))
                self._forest.add(self._stack[-1].node, self._run_cues, text, link_chars)
            self._run, self._run_cues, self._run_link_chars = [], -1, 0

"""A small tree of the blocks of an HTML page, built leniently from its tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|title|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|([^<]+|<)",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul button select option label".split()
)
_EMPTY = frozenset(["hr"])
# Tags whose start ends an open element of the same kind within the nearest container.
_SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "td": "tr", "th": "tr", "tr": "table", "option": "select"}
_INLINE_ONLY = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Blocks nested deeper than this belong to the last one above.
DEPTH = 150


@dataclass
class Text:
    """The text between two block boundaries; ``linked`` characters of it are links."""

    text: str
    linked: int = 0


@dataclass
class Block:
    """A block element with the words of its class, id and role."""

    tag: str
    marks: frozenset[str] = frozenset()
    hidden: bool = False
    items: list[Block | Text] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, frozenset[str]]:
        return self.tag, self.marks


def parse(html: str) -> Block:
    """The page's blocks, below one root; scripts, styles, comments and the title are left out.

    Texts of blocks that are nested too deeply stay apart, within the deepest
    block that is kept.
    """
    root = Block("page")
    stack, text, linked, in_link = [root], [], 0, False
    too_deep: dict[str, int] = {}

    def flush() -> None:
        nonlocal linked
        if text:
            plain = " ".join(unescape("".join(text)).split())
            if plain:
                stack[-1].items.append(Text(plain, min(len(plain), linked)))
            text.clear()
        linked = 0

    for match in _TOKEN.finditer(html):
        _, end, tag, rest, plain = match.groups()
        if plain is not None:
            text.append(plain)
            if in_link:
                linked += len(plain.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not end
        elif tag == "br":
            text.append(" ")
        elif tag in ("img", "input"):
            pass
        if tag not in BLOCKS:
            continue
        flush()
        in_link = in_link and tag != "li"
        if end and too_deep.get(tag):
            too_deep[tag] -= 1
            continue
        if end:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag == tag:
                    del stack[at:]
                    break
            continue
        if stack[-1].tag in _INLINE_ONLY:  # such an element ends where another block starts
            stack.pop()
        if tag in _SIBLINGS:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag == tag or (tag in ("td", "th", "dt", "dd") and stack[at].tag in ("td", "th", "dt", "dd")):
                    del stack[at:]
                    break
                if stack[at].tag in _SIBLINGS[tag].split() or stack[at].tag == "table":
                    break
        if len(stack) > DEPTH:
            if tag not in _EMPTY and tag not in _INLINE_ONLY and tag not in _SIBLINGS:
                too_deep[tag] = too_deep.get(tag, 0) + 1
            continue
        marks: frozenset[str] = frozenset()
        if rest and "=" in rest:
            found = " ".join(a or b or c for a, b, c in _MARKS.findall(rest))
            marks = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()))
        block = Block(tag, marks, bool(rest and _HIDDEN.search(rest)))
        stack[-1].items.append(block)
        if tag not in _EMPTY:
            stack.append(block)
    flush()
    return root


def texts(block: Block) -> Iterator[str]:
    """All texts of a block, in page order."""
    for item in block.items:
        if isinstance(item, Text):
            yield item.text
        elif not item.hidden:
            yield from texts(item)

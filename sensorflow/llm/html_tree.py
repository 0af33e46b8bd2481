"""A tree of the elements of an HTML page, and its text in blocks.

Reads what browsers read: missing end tags, stray ones, comments, quoted attributes with a
">" in them, scripts with tags in their text, and pages cut off in the middle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# A comment, a tag with its attributes, a declaration, or a tag that the end of the page cuts off.
MARKUP = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([A-Za-z][^\s/>]*)([^>]*+)>"""
    r"""|<[!?/][^>]*+(?:>|\Z)|<[A-Za-z][^>]*+\Z""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not markup; none of it is shown as text of the page.
RAW = frozenset("script style title textarea iframe noscript noframes xmp template svg math".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr caption ul".split()
)
# An open element of the left kind ends where one of the right kinds begins.
ENDED_BY = {
    "p": BLOCKS - frozenset("html body li dd dt tr tbody thead tfoot caption summary".split()),
    "li": frozenset(["li"]), "dd": frozenset(["dd", "dt"]), "dt": frozenset(["dd", "dt"]),
    "option": frozenset(["option", "optgroup"]), "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}
# A begun element ends others only up to the nearest of these.
HOLDERS = frozenset("html body ul ol dl table div section article aside main nav header footer form select blockquote".split())


class Element:
    """A tag name, the words of its class, id and role, and texts and elements in page order."""

    __slots__ = ("tag", "names", "children")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.children = tag, names, []


def names_of(attributes: str) -> str:
    if "=" not in attributes:
        return ""
    return " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)).lower()


def parse_page(html: str) -> Element:
    """The elements of a page under one root; the head's and raw elements' text is left out."""
    root = Element("html")
    open_elements = [root]
    at, end = 0, len(html)
    while at < end:
        found = MARKUP.search(html, at)
        text = html[at : found.start() if found else end]
        if text:
            open_elements[-1].children.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        tag = name.lower()
        if found[1] or found[4]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    del open_elements[i:]
                    break
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
            continue
        if tag in ("html", "body", "head"):
            continue
        for i in range(len(open_elements) - 1, 0, -1):
            above = open_elements[i].tag
            if tag in ENDED_BY.get(above, ()):
                del open_elements[i:]
                break
            if above in HOLDERS:
                break
        element = Element(tag, names_of(found[3] or found[6] or ""))
        open_elements[-1].children.append(element)
        if tag not in EMPTY:
            open_elements.append(element)
    return root


def block_texts(root: Element, left_out: set[int]) -> Iterator[str]:
    """The text of each block in page order, white space made one space; elements in left_out (by id) are skipped."""
    line: list[str] = []
    # Walked with a stack of its own, as pages may nest elements thousands deep.
    ahead: list[Element | str | None] = [root]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part is None or part.tag in BLOCKS:
            if text := " ".join("".join(line).split()):
                yield text
            line = []
        if part is None or id(part) in left_out:
            continue
        if part.tag in BLOCKS:
            ahead.append(None)
        elif part.tag in ("br", "td", "th"):
            line.append(" ")
        ahead.extend(reversed(part.children))
    if text := " ".join("".join(line).split()):
        yield text

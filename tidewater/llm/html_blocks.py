"""Text blocks of an HTML page with the place of each in the page's tree."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import xxhash

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style template noscript svg iframe textarea title math object".split())
#: An open element of the first kind ends where one of the second starts.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
_NOISE_TAGS = frozenset("head nav footer aside button select dialog menu".split())
_NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related search share "
    "sidebar social sponsor sponsored subscribe".split()
)
#: Below this depth a path ends in a hash of its remaining names, which keeps it short.
MAX_DEPTH = 60


class Block(NamedTuple):
    path: str
    text: str


def _names(attrs: str) -> list[str]:
    return [n.lower() for m in _NAMES.findall(attrs) for n in "".join(m).split()] if "=" in attrs else []


def _label(tag: str, attrs: str) -> tuple[str, bool]:
    """An element's name for comparing pages, and whether it is page furniture. Only a
    whole name counts: ``with-sidebar`` can hold an article."""
    if tag in ("html", "body", "main", "article"):
        return tag, False
    names = _names(attrs)
    return ".".join([tag, *(re.sub("[0-9]+", "0", n) for n in names)]), tag in _NOISE_TAGS or not _NOISE_NAMES.isdisjoint(names)


def _below(path: str, label: str) -> str:
    path = f"{path}/{label}"
    if path.count("/") <= MAX_DEPTH:
        return path
    return f"{'/'.join(path.split('/', MAX_DEPTH)[:MAX_DEPTH])}/~{xxhash.xxh3_64_hexdigest(path)}"


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without menus, forms, adverts, reader
    comments and other furniture that the markup names as such. Character
    references are decoded, white space inside a block is one space. A form with more
    than half of the text wraps the page and is not furniture."""
    # Blocks with the number of the form around them, 0 for none.
    found: list[tuple[Block, int]] = []
    forms = 0
    # Open block elements: tag, path, furniture, form.
    stack: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    parts: list[str] = []
    # Tags that are open since an advert or the like began within a block.
    hidden: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        hidden.clear()
        if text and not stack[-1][2]:
            found.append((Block(stack[-1][1], text), stack[-1][3]))

    def close(tag: str) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return

    while (m := _TOKEN.search(page, at)) is not None:
        if m.start() > at and not hidden:
            parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _INLINE:
            if hidden and m["end"]:
                if tag in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(tag) :]
            elif tag and tag not in _VOID and not m["end"] and (hidden or not _NOISE_NAMES.isdisjoint(_names(m["attrs"]))):
                hidden.append(tag)
            continue
        if tag in _RAW:
            # Of these only svg and math can be closed by their own tag.
            if not m["end"] and not (tag in ("svg", "math") and m["attrs"].endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            continue
        flush()
        if m["end"]:
            close(tag)
        elif tag not in _VOID:
            # A paragraph ends where any other block starts.
            if stack[-1][0] == "p" or tag in _CLOSED_BY.get(stack[-1][0], ()):
                stack.pop()
            if tag == "tr" and stack[-1][0] == "tr":
                stack.pop()
            _, path, noise, form = stack[-1]
            if tag == "form" and not form:
                forms += 1
                form = forms
            label, furniture = _label(tag, m["attrs"])
            # A header inside an article holds its title.
            furniture |= tag == "header" and "/article" not in path
            stack.append((tag, _below(path, label), noise or furniture, form))
    if not hidden:
        parts.append(html.unescape(page[at:]))
    flush()
    sizes = [0] * (forms + 1)
    for block, form in found:
        sizes[form] += len(block.text)
    return [block for block, form in found if not form or 2 * sizes[form] > sum(sizes)]

"""Blocks of text of an HTML page, with the elements that hold them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}  # hold no tags
MAIN = {"article", "main"}
WHOLE = {"html", "body"} | MAIN  # their names describe the page, not a part beside the text
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}  # all that a head can hold
# Elements around the main text, and words in class, id and role that mark such parts.
ASIDE = RAW | set("head nav footer aside form button select dialog menu template noscript svg object canvas".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices popup promo promotion related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
_DENIAL = {"no", "not", "has", "have", "with", "without", "hide", "is"}  # has-sidebar describes what holds it
CLEAR = 10  # a part with this many times the text of all unmarked ones holds the page's own text


@dataclass
class Part:
    """A marked element. It counts as beside the text unless it holds the text."""

    outer: Part | None
    by_name: bool  # marked by a name or as a form, which may surround the whole page
    chars: int = 0
    holds_text: bool = False


@dataclass(frozen=True)
class Block:
    path: int  # tells apart by the open elements, inline ones left out
    text: str  # white space runs as one space
    main: bool  # inside an article or main element
    aside: bool  # inside a part that isn't main text
    link_chars: int  # characters of the text inside links


def _names_aside(attributes: str) -> bool:
    for quoted in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in "".join(quoted).split():
            words = [w for w in re.split(r"[-_0-9]+|(?<=[a-z])(?=[A-Z])", name) if w]
            ends = {words[0].lower(), words[-1].lower()} if words else set()
            if ends & ASIDE_WORDS and not ends & _DENIAL:
                return True
    return False


def _mark(name: str, attributes: str, inside_main: bool, outer: Part | None) -> Part | None:
    """The innermost marked part that an element belongs to."""
    if name in ASIDE or name == "header" and not inside_main:
        return Part(outer, name == "form")
    return Part(outer, True) if name not in WHOLE and _names_aside(attributes) else outer


def _holding(part: Part | None) -> None:
    while part and not part.holds_text:
        part.holds_text = True
        part = part.outer


def page_blocks(html: str) -> list[Block]:
    """The blocks that hold text, in page order.

    Any element but an inline one ends a block. Missing end tags are supplied as
    browsers do for the head, paragraphs and list items; the end closes the rest.
    A marked part that surrounds the first article, or nearly all text of a page
    without one, doesn't count as beside it.
    """
    # Name, path, whether inside the main element, marked part, whether inside a link.
    stack: list[tuple[str, int, bool, Part | None, bool]] = [("", 0, False, None, False)]
    opened = Counter()
    found: list[tuple[int, str, bool, Part | None, int]] = []
    marked: list[Part] = []
    parts: list[str] = []
    links = at = 0
    has_main = False

    def text(end: int) -> None:
        nonlocal links
        if end > at:
            parts.append(unescape(html[at:end]))
            if stack[-1][0] == "head" and not parts[-1].isspace():
                leave(len(stack) - 1)
            if stack[-1][4]:
                links += len(parts[-1])

    def close() -> None:
        nonlocal links
        if content := " ".join("".join(parts).split()):
            _, path, main, part, _ = stack[-1]
            found.append((path, content, main, part, min(links, len(content))))
            if part:
                part.chars += len(content)
        parts.clear()
        links = 0

    def leave(depth: int) -> None:
        opened.subtract(name for name, *_ in stack[depth:])
        del stack[depth:]

    while tag := _TAG.search(html, at):
        text(tag.start())
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        inline = name in INLINE
        if name == "br":
            parts.append(" ")
            continue
        if tag[1]:
            if not inline:
                close()
            depth = len(stack) - 1 if opened[name] else 0
            while depth and stack[depth][0] != name and not (inline and stack[depth][0] not in INLINE):
                depth -= 1
            if depth and stack[depth][0] == name:
                if inline and stack[depth][3] is not stack[depth - 1][3]:
                    close()
                leave(depth)
            continue
        if stack[-1][0] == "head" and name not in HEAD:
            close()
            leave(len(stack) - 1)
        _, path, main, outer, in_link = stack[-1]
        part = _mark(name, tag[3], main, outer)
        if not inline or part is not outer:
            close()
        if name in VOID:
            continue
        if not inline:
            depth = len(stack)
            while stack[depth - 1][0] in INLINE:
                depth -= 1
            above = stack[depth - 1][0]
            if above == "p" or above == name and name in ("li", "dt", "dd", "option", "tr", "td", "th"):
                depth -= 1
            if depth < len(stack):
                leave(depth)
                _, path, main, outer, in_link = stack[-1]
                part = _mark(name, tag[3], main, outer)
            path = xxhash.xxh3_64_intdigest(f"{path}/{name}")
        if part is not outer:
            marked.append(part)
        if name in MAIN and not has_main:
            has_main = True
            _holding(part)
        opened[name] += 1
        stack.append((name, path, main or name in MAIN, part, in_link or name == "a"))
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            leave(len(stack) - 1)
    text(len(html))
    close()
    free = sum(len(content) for _, content, _, part, _ in found if part is None or part.holds_text)
    for part in marked if not has_main else ():
        if part.by_name and part.chars > CLEAR * free:
            _holding(part)
    beside: dict[int, bool] = {}
    for part in marked:  # outer parts come first
        beside[id(part)] = not part.holds_text or part.outer is not None and beside[id(part.outer)]
    return [Block(path, content, main, part is not None and beside[id(part)], n) for path, content, main, part, n in found]

"""Web pages as nested parts, and wrappers: what the pages of one site have in common.

A wrapper is a regular expression without alternatives over tags and texts. It starts
as one page. Each further page is aligned with it, token by token. Where texts differ,
the text becomes a slot. Where tags differ, parts that repeat what stands before them
become a repeated group, and all others become optional.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b

VALUE = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
TAG = re.compile(rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)({VALUE})(?:>|\Z)|[!?/][^>]*+(?:>|\Z))", re.S)
NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that make a block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no markup, and elements inside a text whose content is not read.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "iframe noembed noframes noscript script style textarea title xmp".split()}
UNREAD = frozenset("audio button canvas datalist math object select svg template video".split())
#: An open element of the second kind ends where one of the first begins, unless a list or table lies between.
CELLS, ROWS, TERMS = ("td", "th"), ("tr", "td", "th"), ("dd", "dt")
ENDS = {"li": ("li",), "dd": TERMS, "dt": TERMS, "td": CELLS, "th": CELLS, "tr": ROWS, "tbody": (*ROWS, "thead", "tbody"), "tfoot": (*ROWS, "thead", "tbody")}
FENCES = frozenset(("ul", "ol", "menu", "dl", "table"))
TABLE = frozenset(("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"))
#: Elements that lie deeper count as part of the one around them.
DEEPEST = 100
#: Parts in a repeated group at most, and parts in a row before those with the same tag are taken together.
PERIOD, LONGEST = 4, 60
#: A text is part of the template if so many different pages have it, and none another one.
LEAST_PAGES = 10
TEXT = "#"


@dataclass(slots=True)
class Part:
    key: str  # a tag with its names, TEXT, or the keys of a group in brackets
    parts: list[Part] = field(default_factory=list)
    many: bool = False
    pages: int = 1
    text: int | None = None  # hash of the only text here; None for a slot
    seen: tuple[int, ...] = ()  # the smallest hashes of pages with that text
    chars: int = 0
    linked: int = 0
    places: list[int] = field(default_factory=list)  # which of its page's texts it stands for


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def tag_key(tag: str, attributes: str) -> str:
    """The tag with its class names, id and role; digits count as one."""
    if "=" not in attributes:
        return tag
    names = [next(v for v in found[1:] if v is not None) for found in (m.groups() for m in NAMED.finditer(attributes)) if any(v is not None for v in found[1:])]
    return " ".join([tag, *re.sub(r"\d+", "0", " ".join(names)).split()[:6]])


def parse(source: str) -> tuple[Part, list[str]]:
    """The parts of a page, read as a browser would, and its texts in order, each with single spaces."""
    root, texts, own = Part(""), [], digest(source)
    stack: list[tuple[str, Part]] = [("", root)]
    held: list[str] = []
    linked = in_link = 0
    unread: tuple[str, int] | None = None

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            stack[-1][1].parts.append(Part(TEXT, text=digest(text), seen=(own,), chars=len(text), linked=min(linked, len(text)), places=[len(texts)]))
            texts.append(text)
        held.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal unread, in_link
        del stack[depth:]
        in_link = 0
        if unread and unread[1] > depth:
            unread = None

    at = 0
    while at < len(source):
        tag = TAG.search(source, at)
        between = source[at : tag.start() if tag else len(source)]
        if between and not unread:
            words = html.unescape(between) if "&" in between else between
            held.append(words)
            linked += len(words) * in_link
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, ending = tag[2].lower(), bool(tag[1])
        if name in BLOCKS:
            flush()
            if ending:
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] == name:
                        close(depth)
                        break
                    if stack[depth][0] in ("td", "th", "table", "caption") and name not in TABLE:
                        break
                continue
            if stack[-1][0] == "p" or (stack[-1][0][:1] == name[:1] == "h" and stack[-1][0][1:].isdigit() and name[1:].isdigit()):
                close(len(stack) - 1)
            for depth in range(len(stack) - 1, 0, -1) if name in ENDS else ():
                if stack[depth][0] in FENCES:
                    break
                if stack[depth][0] in ENDS[name]:
                    close(depth)
            if name != "hr":
                part = stack[-1][1]
                if len(stack) < DEEPEST:
                    part = Part(tag_key(name, tag[3]))
                    stack[-1][1].parts.append(part)
                stack.append((name, part))
        elif name in RAW and not ending:
            end = RAW[name].search(source, at)
            at = end.start() if end else len(source)
        elif name in UNREAD:
            if ending and unread and unread[0] == name:
                unread = None
            elif not ending and not unread and not tag[3].endswith("/"):
                unread = (name, len(stack))
        elif name == "a":
            in_link = int(not ending)
        elif name == "br":
            held.append(" ")
    flush()
    return root, texts


def group_key(parts: list[Part]) -> str:
    return parts[0].key if len(parts) == 1 else f"({'|'.join(p.key for p in parts)})"


def unite(one: Part, other: Part, pages: int = 0) -> None:
    """Let ``one`` stand for both; ``pages`` is how many pages ``other`` adds."""
    one.many |= other.many
    one.pages += pages
    if not pages:  # a wrapper doesn't grow with the texts of its pages
        one.places += other.places
    if one.key == TEXT:
        one.chars, one.linked = one.chars + other.chars, one.linked + other.linked
        if one.text is None or one.text != other.text:
            one.text, one.seen = None, ()
        elif one.seen != other.seen:
            one.seen = tuple(sorted({*one.seen, *other.seen})[:LEAST_PAGES])
        return
    parts = []
    for a, b in aligned(one.parts, other.parts):
        if a and b:
            unite(a, b, b.pages if pages else 0)
        parts.append(a or b)
    one.parts = shortened(parts)


def shortened(parts: list[Part]) -> list[Part]:
    """A row of too many parts has each tag once, in any order and number."""
    if len(parts) <= LONGEST:
        return parts
    tags: dict[str, Part] = {}
    for part in parts:
        for each in part.parts if part.key[0] == "(" else [part]:
            each.key = each.key.split(" ")[0]
            if each.key in tags:
                unite(tags[each.key], each)
                tags[each.key].many = True
            else:
                tags[each.key] = each
    return list(tags.values())


def repeats_joined(parts: list[Part], groups: frozenset[str] = frozenset()) -> list[Part]:
    """Parts that follow each other again and again as one repeated part or group; ``groups`` are groups known from elsewhere."""
    for size in range(1, PERIOD + 1):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            last, before = out[-size:], out[-2 * size : -size]
            if len(last) < size:
                continue
            key = group_key(last)
            if before and before[-1].key == key:
                unite(before[-1], last[0] if size == 1 else Part(key, last))
                before[-1].many = True
                del out[-size:]
            elif size > 1 and len(before) == size and group_key(before) == key:
                group = Part(key, before, many=True, pages=max(p.pages for p in before))
                unite(group, Part(key, last))
                out[-2 * size :] = [group]
            elif size > 1 and key in groups:
                out[-size:] = [Part(key, last, pages=max(p.pages for p in last))]
        parts = out
    return parts


def fold(part: Part) -> Part:
    """The part with all repeats inside it joined."""
    for each in part.parts:
        fold(each)
    if len(part.parts) > 1:
        part.parts = shortened(repeats_joined(part.parts))
    if part.key in ("div", "section"):  # without a name it is told apart by what it begins with
        part.key = " ".join([part.key, *(">" + p.key.split(" ")[0] for p in part.parts[:3])])
    return part


def aligned(one: list[Part], other: list[Part], fixed: bool = False) -> Iterator[tuple[Part | None, Part | None]]:
    """Parts of both in order, those that match as pairs and all others alone; with ``fixed``, ``one`` isn't changed."""
    keys, own = [p.key for p in one], [p.key for p in other]
    if keys == own:
        yield from zip(one, other, strict=True)
        return
    groups = frozenset(k for k in (*keys, *own) if k[0] == "(")
    if groups:
        one, other = one if fixed else repeats_joined(one, groups), repeats_joined(other, groups)
        keys, own = [p.key for p in one], [p.key for p in other]
    tags = set(keys)  # a row that was shortened has tags without names
    own = [k if k in tags or k.split(" ")[0] not in tags else k.split(" ")[0] for k in own]
    for _, a, b, c, d in SequenceMatcher(None, keys, own, autojunk=False).get_opcodes():
        if keys[a:b] == own[c:d]:
            yield from zip(one[a:b], other[c:d], strict=True)
        else:
            yield from ((p, None) for p in one[a:b])
            yield from ((None, p) for p in other[c:d])


def pattern(part: Part, pages: int | None = None) -> str:
    """The wrapper as a readable expression: ``*`` is a slot, ``+`` repeats and ``?`` is optional."""
    if part.key == TEXT:
        return "*" if part.text is None else "text"
    inner = " ".join(pattern(p, part.pages) for p in part.parts)
    out = inner if not part.key else f"({inner})" if part.key[0] == "(" else f"<{part.key}>{inner}</>"
    return out + "+" * part.many + "?" * (pages is not None and part.pages < pages)

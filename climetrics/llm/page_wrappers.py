"""Wrappers of web pages: what pages of one kind share, inferred by aligning them.

A wrapper is a union-free regular expression over elements. It starts as the first
page and is generalised by each further one. Where both have an element, its content is
aligned in turn. An element that one of them lacks becomes optional, neighbours that
recur become a repeated group, and text that differs becomes a slot. What is no slot
in the end is part of the template.

Wrappers of parts of the pages are aligned like pages, so they can be inferred in
any grouping.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterator
from typing import NamedTuple

TEXT = "#"
LONGEST_GROUP = 4


class Node(NamedTuple):
    """An element, or the text of a block (tag ``#``).

    ``path`` tells where it stands, ``pages`` how many pages have it; it is optional if its parent is on
    more. ``text`` is what all have there; None is a slot, or an element.
    """
    tag: str
    path: int
    pages: int
    repeated: bool
    text: str | None
    inside: list

    @classmethod
    def of(cls, packed: list) -> Node:
        """A node from the nested lists that JSON makes of it."""
        return cls(*packed[:5], [cls.of(inner) for inner in packed[5]])


def aligned(a: Node, b: Node, same_page: bool = False) -> Node:
    """The node that stands for both, of two pages or of one (``same_page``)."""
    return Node(a.tag, a.path, max(a.pages, b.pages) if same_page else a.pages + b.pages, a.repeated or b.repeated or same_page,
                a.text if a.text == b.text else None, align(a.inside, b.inside, same_page))


def align(a: list[Node], b: list[Node], same_page: bool = False) -> list[Node]:
    """Both rows of siblings as one. At a mismatch the next place in ``a`` with the tag wanted goes on; what is skipped is optional."""
    places: dict[str, list[int]] = {}
    for at, node in enumerate(a):
        places.setdefault(node.tag, []).append(at)
    joined, start = [], 0
    for node in b:
        own = places.get(node.tag, ())
        place = bisect_left(own, start)
        if place == len(own):
            joined.append(node)
            continue
        joined += a[start:own[place]]
        joined.append(aligned(a[own[place]], node, same_page))
        start = own[place] + 1
    return folded(joined + a[start:])


def folded(siblings: list[Node]) -> list[Node]:
    """Siblings with recurring groups of up to LONGEST_GROUP neighbours as one repeated group each."""
    kept: list[Node] = []
    for node in siblings:
        kept.append(node)
        for size in range(1, LONGEST_GROUP + 1):
            group, before = kept[-size:], kept[-2 * size:-size]
            if len(before) == size and all(x.tag == y.tag for x, y in zip(before, group)):
                kept[-2 * size:] = [aligned(x, y, same_page=True) for x, y in zip(before, group)]
                break
    return kept


def has_slots(wrapper: Node) -> bool:
    """Whether any text differs between its pages."""
    return wrapper.tag == TEXT and wrapper.text is None or any(map(has_slots, wrapper.inside))


def template_texts(wrapper: Node, least_pages: int, content: Collection[str] = (), all_pages: int | None = None) -> Iterator[tuple[int, str]]:
    """Path and text of everything in the template that ``least_pages`` or more agree on.

    In elements named in ``content`` all pages have to: what some of them share there may be a copied passage.
    """
    all_pages = all_pages or wrapper.pages
    if wrapper.tag.partition(".")[0] in content:
        least_pages = max(least_pages, all_pages)
    if wrapper.tag == TEXT and wrapper.text is not None and wrapper.pages >= least_pages:
        yield wrapper.path, wrapper.text
    for inner in wrapper.inside:
        yield from template_texts(inner, least_pages, content, all_pages)

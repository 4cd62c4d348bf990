"""Wrapper induction: union-free regular expressions that describe the pages of a site.

A wrapper starts as the token stream of one page and is generalised by aligning further pages with
it (after Crescenzi, Mecca and Merialdo, 2001). Each mismatch is resolved without a union:

- text that differs between pages becomes a slot;
- an element present on only one side becomes optional;
- an element that matches an earlier term closes a repeated group.

Elements are aligned only with their siblings, so the expression mirrors the markup's nesting.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from offerlake.llm.html_tree import TEXT_TAG, Node


@dataclass
class Wrapper:
    """The expression for one element or text node, with its match statistics.

    ``loops`` holds the keys of the first and last ``terms`` in each repeated group. ``digest`` is a
    checksum of the text at this position, and ``page_digest`` of all prose on the matching pages.
    Each becomes None once it differs between two pages. ``missed`` counts the pages merged before
    this term was added.
    """

    key: str
    optional: bool = False
    terms: list["Wrapper"] = field(default_factory=list)
    loops: list[list[str]] = field(default_factory=list)
    pages: int = 0
    matches: int = 0
    chars: int = 0
    link_chars: int = 0
    digest: int | None = 0
    page_digest: int | None = 0
    missed: int = 0

    @classmethod
    def of(cls, page: Node) -> "Wrapper":
        """Build a wrapper from a single page."""
        wrapper = cls(page.key)
        wrapper._match(page, _prose_digest(page))
        return wrapper

    @classmethod
    def from_json(cls, text: str) -> "Wrapper":
        return json.loads(text, object_hook=lambda fields: cls(**fields))

    @property
    def is_constant(self) -> bool:
        """Whether distinct pages have the same text here. Duplicates of one page do not count."""
        return self.digest is not None and self.page_digest is None

    def to_json(self) -> str:
        return json.dumps(self, default=vars, separators=(",", ":"))

    def absorb(self, other: "Wrapper") -> None:
        """Merge ``other`` into this wrapper, generalising it to accept the pages of both."""
        self._absorb(other, self.pages)

    def prune(self, max_rare_terms: int) -> None:
        """Drop rare terms, keeping the ``max_rare_terms`` with the highest page counts.

        A term is rare if it and all its descendants have support below 0.5. Support is the fraction
        of pages containing a term since it was added.
        """
        support_by_id: dict[int, float] = {}

        def compute_support(term: Wrapper) -> float:
            support = term.pages / max(self.pages - term.missed, 1)
            support_by_id[id(term)] = max([support, *map(compute_support, term.terms)])
            return support_by_id[id(term)]

        compute_support(self)
        rare_terms = [
            term for term in self._descendants() if support_by_id[id(term)] < 0.5
        ]
        if len(rare_terms) > max_rare_terms:
            rare_terms.sort(
                key=lambda term: (term.pages, support_by_id[id(term)]), reverse=True
            )
            self._forget(set(map(id, rare_terms[max_rare_terms:])))

    def pattern(self) -> str:
        """Render the tag expression, with ``#text`` for constant text and ``#slot`` otherwise."""
        if self.key == TEXT_TAG:
            return "#slot" if self.digest is None else TEXT_TAG
        parts = [
            f"({term.pattern()})?" if term.optional else term.pattern()
            for term in self.terms
        ]
        for first, last in self._loop_spans():
            parts[first] = f"({parts[first]}"
            parts[last] = f"{parts[last]})+"
        return f"<{self.key}>{''.join(parts)}</{self.key}>"

    def _absorb(self, other: "Wrapper", prior_page_count: int) -> None:
        keys = [other_term.key for other_term in other.terms]
        for term, other_term in zip(self._align(keys), other.terms):
            term.optional |= other_term.optional
            term.missed = (
                term.missed if term.pages else prior_page_count
            ) + other_term.missed
            term._absorb(other_term, prior_page_count)
        for loop in other.loops:
            if loop not in self.loops:
                self._move(self._index(loop[1]) + 1, self._index(loop[0]))
        self.digest = (
            other.digest if not self.pages or self.digest == other.digest else None
        )
        all_duplicates = not self.pages or self.page_digest == other.page_digest
        self.page_digest = other.page_digest if all_duplicates else None
        self.pages += other.pages
        self.matches += other.matches
        self.chars += other.chars
        self.link_chars += other.link_chars

    def _match(self, node: Node, page_digest: int) -> None:
        """Record another occurrence of this term on the same page."""
        if node.text:
            self.chars += len(node.text)
            self.link_chars += node.link_chars
            self.digest = zlib.crc32(node.text.encode(errors="replace"), self.digest)
        else:
            keys = [child.key for child in node.children]
            for term, child in zip(self._align(keys), node.children):
                term._match(child, page_digest)
        self.pages, self.page_digest = 1, page_digest
        self.matches += 1

    def _align(self, keys: Iterable[str]) -> list["Wrapper"]:
        """Return the term for each sibling key, generalising the wrapper at every mismatch."""
        aligned, cursor = [], 0
        for key in keys:
            if cursor == len(self.terms) or self.terms[cursor].key != key:
                if (term_index := self._index(key)) is None:
                    is_optional = self.matches > 0 or cursor < len(self.terms)
                    self.terms.insert(cursor, Wrapper(key, optional=is_optional))
                else:
                    self._move(cursor, term_index)
                    cursor = term_index
            aligned.append(self.terms[cursor])
            cursor += 1
        self._move(cursor, len(self.terms))
        return aligned

    def _move(self, cursor: int, target: int) -> None:
        """Allow a jump to ``target``: forward via optional terms, backward via a repeated group."""
        if target >= cursor:
            for term in self.terms[cursor:target]:
                term.optional = True
        elif [self.terms[target].key, self.terms[cursor - 1].key] not in self.loops:
            self._repeat(target, cursor - 1)

    def _repeat(self, first: int, last: int) -> None:
        """Add a repeated group. Groups must nest, so extend it over any it partially overlaps."""
        spans = self._loop_spans()
        start = min(
            [first, *(low for low, high in spans if low < first <= high < last)]
        )
        end = max([last, *(high for low, high in spans if first < low <= last < high)])
        for term in self.terms[start:first] + self.terms[last + 1 : end + 1]:
            term.optional = True
        if (start, end) not in spans:
            self.loops.append([self.terms[start].key, self.terms[end].key])

    def _index(self, key: str) -> int | None:
        for index, term in enumerate(self.terms):
            if term.key == key:
                return index
        return None

    def _loop_spans(self) -> list[tuple[int, int]]:
        index_by_key = {term.key: index for index, term in enumerate(self.terms)}
        return [(index_by_key[first], index_by_key[last]) for first, last in self.loops]

    def _descendants(self) -> Iterator["Wrapper"]:
        for term in self.terms:
            yield term
            yield from term._descendants()

    def _forget(self, term_ids: set[int]) -> None:
        self.terms = [term for term in self.terms if id(term) not in term_ids]
        remaining_keys = {term.key for term in self.terms}
        self.loops = [loop for loop in self.loops if remaining_keys.issuperset(loop)]
        for term in self.terms:
            term._forget(term_ids)


def _prose_digest(node: Node, digest: int = 0) -> int:
    """Compute a checksum that matches for duplicate pages, even if menus and adverts differ."""
    if node.text and 2 * node.link_chars < len(node.text):
        return zlib.crc32(node.text.encode(errors="replace"), digest)
    for child in node.children:
        if not child.furniture or _contains_title(child):
            digest = _prose_digest(child, digest)
    return digest


def _contains_title(node: Node) -> bool:
    return node.tag in ("h1", "main") or any(map(_contains_title, node.children))

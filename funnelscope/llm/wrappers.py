"""Wrapper induction: union-free regular expressions over the tags and texts of a site's pages.

The method follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as a wrapper
that matches only itself. Two wrappers are aligned and generalised at each mismatch:

- a text mismatch becomes a *slot* (a variable field);
- a tag mismatch that repeats the preceding terms (a *square* in the paper) becomes a repeated group;
- any other tag mismatch becomes an optional term.

Because wrappers are aligned with each other, a site's pages can be merged by partial aggregation.
Terms also track match counts, and a wrapper records each slot's *constants*: the texts that occur
there on every page, even among varying texts in a repeated group. Both are later used to separate
content from template.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

# Term kinds. All but the first two are elements, classified by markup. FURNITURE is boilerplate.
TEXT, GROUP = "text", "group"
BOX = "box"
MAIN = "main"
ARTICLE = "article"
FURNITURE = "furniture"
TITLE = "title"
PARAGRAPH = "paragraph"
LISTING = "listing"

# Beyond these limits, mismatches become optional terms: the wrapper grows but still matches.
_MAX_REPEAT_LENGTH = 4
_MAX_LOOKAHEAD = 64

# Paths use a polynomial hash of their keys' checksums, modulo a prime.
_PATH_MULTIPLIER = 0x1E3779B97F4A7C15
_PATH_MODULUS = 2**61 - 1


class PathConstants(NamedTuple):
    """The number of pages with text at a path, and the text checksums common to all of them."""

    pages: int
    texts: frozenset[int]


# Schema of the constants on the second line of :func:`dump_wrapper` output.
CONSTANTS_SCHEMA = "array<struct<path:long,pages:long,texts:array<long>>>"


class Term(NamedTuple):
    """A text node, an element with its children, or a repeated group of terms.

    Attributes:
        key: Terms match if their keys are equal. Elements use ``tag.class.class>detail``.
        count: Number of times the term has matched.
        plain, linked: Number of characters a text term has matched outside and inside links.
        constant: Checksum of the text if it has never varied, or None for a slot.
        blocks: Text blocks of the page being extracted that a text term has matched.
        constants: Constants keyed by path hash. Set only on the root term.
    """

    kind: str
    key: str
    body: tuple[Term, ...] = ()
    is_optional: bool = False
    count: int = 1
    plain: int = 0
    linked: int = 0
    constant: int | None = None
    blocks: tuple[int, ...] = ()
    constants: Mapping[int, PathConstants] | None = None

    @property
    def tag(self) -> str:
        return self.key.partition(">")[0].partition(".")[0]

    def size(self) -> int:
        return 1 + sum(term.size() for term in self.body)

    def pattern(self) -> str:
        """Render the term in regular expression notation."""
        body_pattern = "".join(term.pattern() for term in self.body)
        if self.kind == TEXT:
            text = "#TEXT" if self.constant is None else "#FIXED"
        elif self.kind == GROUP:
            text = f"({body_pattern})+"
        else:
            text = f"<{self.key.partition('>')[0]}>{body_pattern}</>"
        return f"({text})?" if self.is_optional else text


def dump_wrapper(wrapper: Term) -> str:
    """Serialise a wrapper as two lines of JSON: the terms, then the constants."""

    def encode_term(term: Term) -> list:
        fields = [
            term.kind,
            term.key,
            [encode_term(t) for t in term.body],
            int(term.is_optional),
            term.count,
        ]
        return (
            fields + [term.plain, term.linked, term.constant]
            if term.kind == TEXT
            else fields
        )

    constants = [
        {"path": path, "pages": pages, "texts": sorted(texts)}
        for path, (pages, texts) in sorted((wrapper.constants or {}).items())
    ]
    lines = (
        json.dumps(line, separators=(",", ":"))
        for line in (encode_term(wrapper), constants)
    )
    return "\n".join(lines)


def load_wrapper(text: str) -> Term:
    def decode_term(
        kind: str, key: str, body: list, is_optional: int, *counts: int | None
    ) -> Term:
        return Term(
            kind,
            key,
            tuple([decode_term(*fields) for fields in body]),
            bool(is_optional),
            *counts,
        )

    terms, entries = map(json.loads, text.split("\n"))
    constants = {
        entry["path"]: PathConstants(entry["pages"], frozenset(entry["texts"]))
        for entry in entries
    }
    return decode_term(*terms)._replace(constants=constants)


def iter_content_texts(page: Term) -> Iterator[tuple[int, Term]]:
    """Yield the path hash and term of each text outside the page's boilerplate."""
    stack = [(page, 0)]
    while stack:
        term, parent_path = stack.pop()
        path = _path(parent_path, term.key)
        if term.kind == TEXT:
            yield path, term
        elif term.kind != FURNITURE:
            stack += [(child, path) for child in term.body]


def page_to_wrapper(page: Term) -> Term:
    """Convert a page to a single-page wrapper in which every text is a constant."""
    checksums_by_path: dict[int, set[int]] = {}
    for path, text in iter_content_texts(page):
        checksums_by_path.setdefault(path, set()).add(text.constant)
    constants = {
        path: PathConstants(1, frozenset(texts))
        for path, texts in checksums_by_path.items()
    }
    return page._replace(constants=constants)


def generalise(left: Term, right: Term) -> Term:
    """Merge two terms with the same key into one that matches everything either matches."""
    is_optional = left.is_optional or right.is_optional
    count = left.count + right.count
    if left.kind == TEXT:
        constant = left.constant if left.constant == right.constant else None
        char_counts = (left.plain + right.plain, left.linked + right.linked)
        return Term(
            TEXT,
            TEXT,
            (),
            is_optional,
            count,
            *char_counts,
            constant,
            left.blocks + right.blocks,
        )
    body = (
        _build_group_body(left.body + right.body)
        if left.kind == GROUP
        else _align(left.body, right.body)
    )
    constants = left.constants or right.constants
    if left.constants and right.constants:
        constants = _merge_constants(left, right)
    return Term(left.kind, left.key, body, is_optional, count, constants=constants)


def _merge_constants(left: Term, right: Term) -> Mapping[int, PathConstants]:
    merged = dict(left.constants)
    for path, incoming in right.constants.items():
        existing = merged.get(path, PathConstants(0, incoming.texts))
        merged[path] = PathConstants(
            incoming.pages + existing.pages, incoming.texts & existing.texts
        )
    return merged


def collapse_repeats(term: Term) -> Term:
    """Collapse consecutive terms with the same key into groups, without requiring a mismatch."""
    if not term.body or (len(term.body) == 1 and not term.body[0].body):
        return term
    body = [collapse_repeats(child) for child in term.body]
    loops = {
        key: frozenset([key])
        for key, next_key in pairwise(_keys(body))
        if key == next_key
    }
    return term._replace(body=tuple(_collapse_loops(body, loops) if loops else body))


def strip_boilerplate(term: Term) -> Term:
    """Replace boilerplate contents with a checksum, so that different pages remain distinct."""
    if term.kind == FURNITURE:
        return term._replace(body=(Term(TEXT, TEXT, constant=_checksum(term) % 2**32),))
    return (
        term._replace(body=tuple(map(strip_boilerplate, term.body)))
        if term.body
        else term
    )


def _checksum(term: Term) -> int:
    return (term.constant or 0) + sum(map(_checksum, term.body))


def get_path_hashes(wrapper: Term) -> list[int]:
    """Return the sorted hashes of all root-to-term key paths. Repetition adds no new paths."""
    path_hashes: set[int] = set()

    def visit(term: Term, parent_path: int) -> None:
        path_hashes.add(path := _path(parent_path, term.key))
        for child in _flatten(term.body):
            visit(child, path)

    visit(wrapper, 0)
    return sorted(path_hashes)


def _path(parent_path: int, key: str) -> int:
    return (parent_path * _PATH_MULTIPLIER + zlib.crc32(key.encode())) % _PATH_MODULUS


def _align(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    if _keys(left) == _keys(right):
        return tuple(map(generalise, left, right))

    loops_by_key: dict[str, frozenset[str]] = {}
    for term in (*left, *right):
        if term.kind == GROUP:
            _register_loop(loops_by_key, term.body)
    while True:
        left = _collapse_loops(left, loops_by_key)
        right = _collapse_loops(right, loops_by_key)
        pairs, repeat = _pair_terms(left, right)
        if not repeat:
            return tuple(
                generalise(a, b) if a and b else (a or b)._replace(is_optional=True)
                for a, b in pairs
            )
        _register_loop(loops_by_key, _flatten(repeat))


def _pair_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> tuple[list[tuple[Term | None, Term | None]], Sequence[Term]]:
    """Pair the terms in order, stopping at the first mismatch caused by a repeated sequence."""
    left_keys, right_keys = _keys(left), _keys(right)
    pairs: list[tuple[Term | None, Term | None]] = []
    i = j = 0
    while i < len(left) or j < len(right):
        if left_keys[i : i + 1] == right_keys[j : j + 1]:
            pairs.append((left[i], right[j]))
            i, j = i + 1, j + 1
        elif repeat := _find_repeat_before(left, i) or _find_repeat_before(right, j):
            return pairs, repeat
        elif i < len(left) and _skip_distance(
            left_keys, i, right_keys, j
        ) <= _skip_distance(right_keys, j, left_keys, i):
            pairs.append((left[i], None))
            i += 1
        else:
            pairs.append((None, right[j]))
            j += 1
    return pairs, ()


def _skip_distance(
    keys: list[str], pos: int, other_keys: list[str], other_pos: int
) -> int:
    """Count the terms to skip to match the other side's next term, up to the lookahead limit."""
    lookahead = keys[pos : pos + _MAX_LOOKAHEAD]
    is_found = other_pos < len(other_keys) and other_keys[other_pos] in lookahead
    return lookahead.index(other_keys[other_pos]) if is_found else _MAX_LOOKAHEAD


def _find_repeat_before(terms: Sequence[Term], pos: int) -> Sequence[Term]:
    """Find the preceding terms that repeat at ``pos``. Partial repeats are allowed for body text."""
    if pos < len(terms):
        for length in range(1, min(pos, _MAX_REPEAT_LENGTH) + 1):
            candidate = terms[pos - length : pos]
            if candidate[0].key == terms[pos].key and (
                _keys(candidate) == _keys(terms[pos : pos + length])
                or all(
                    term.kind in (PARAGRAPH, LISTING, TEXT)
                    for term in _flatten(candidate)
                )
            ):
                return candidate
    return ()


def _register_loop(
    loops_by_key: dict[str, frozenset[str]], members: Sequence[Term]
) -> None:
    keys = _keys(members)
    loop = frozenset(keys).union(*(loops_by_key.get(key, ()) for key in keys))
    loops_by_key.update(dict.fromkeys(loop, loop))


def _collapse_loops(
    terms: Sequence[Term], loops_by_key: dict[str, frozenset[str]]
) -> list[Term]:
    """Replace each run of terms belonging to the same loop with a repeated group."""

    def get_loop(term: Term) -> frozenset[str] | None:
        return loops_by_key.get(term.body[0].key if term.kind == GROUP else term.key)

    collapsed: list[Term] = []
    for keys, members in groupby(terms, get_loop):
        run = list(members)
        if keys:
            is_optional = all(t.is_optional for t in run)
            count = max(t.count for t in run)
            run = [
                Term(
                    GROUP,
                    f"+{min(keys)}",
                    _build_group_body(_flatten(run)),
                    is_optional,
                    count,
                )
            ]
        collapsed += run
    return collapsed


def _build_group_body(terms: Iterable[Term]) -> tuple[Term, ...]:
    """Build a group body with one term per key. Multiple terms are optional, to allow any order."""
    terms_by_key: dict[str, list[Term]] = {}
    for term in terms:
        terms_by_key.setdefault(term.key, []).append(term)
    merged = map(_generalise_all, terms_by_key.values())
    is_multi_key = len(terms_by_key) > 1
    return tuple(
        t if t.is_optional == is_multi_key else t._replace(is_optional=is_multi_key)
        for t in merged
    )


def _generalise_all(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return generalise(_generalise_all(terms[:mid]), _generalise_all(terms[mid:]))


def _flatten(terms: Iterable[Term]) -> list[Term]:
    return [
        member
        for term in terms
        for member in (term.body if term.kind == GROUP else (term,))
    ]


def _keys(terms: Iterable[Term]) -> list[str]:
    return [term.key for term in terms]

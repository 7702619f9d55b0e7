"""Fault-tolerant HTML parsing into a well-nested tree of block elements and text blocks."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from funnelscope.llm.wrappers import (
    ARTICLE,
    BOX,
    FURNITURE,
    LISTING,
    MAIN,
    PARAGRAPH,
    TEXT,
    TITLE,
    Term,
)

# These limit term nesting without dropping text. Past the first limit, plain containers only split
# blocks. Past the second, so do non-boilerplate elements whose kind is already open past that limit.
_MAX_PLAIN_DEPTH, _MAX_DEPTH = 50, 80

# Matches a comment, a raw text element with its content, a tag, or a declaration.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# No code point has this many digits, and Python raises an error when parsing very long integers.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|itemprop|hidden|style", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names that do not describe an element's role: "has-sidebar", "tag-social", or a hash like "1ad3f".
_IGNORED_NAME = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|\b[a-z]*\d+[a-z]\w*"
)

# HTML block elements, grouped by term kind.
_BLOCK_TAGS_BY_KIND = {
    TITLE: "h1",
    PARAGRAPH: "p h2 h3 h4 h5 h6 pre blockquote figure figcaption caption",
    LISTING: "ul ol li dl dt dd table thead tbody tfoot tr td th",
    BOX: "div section center details summary address hgroup fieldset",
    MAIN: "main",
    ARTICLE: "article",
    FURNITURE: "nav menu header footer aside form dialog",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _BLOCK_TAGS_BY_KIND.items() for tag in tags.split()
}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TAGS_CLOSED_BY_BLOCKS = _HEADINGS | {"p"}
# A heading's id is often generated from its text, and a table's "header" is part of the table.
_NON_BOILERPLATE_TAGS = _HEADINGS | {"main", "thead", "th"}
# Unlike forms and headers, these never wrap an article or contain its headline.
_SKIPPED_BLOCK_TAGS = frozenset("aside dialog footer menu nav".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_TRACKED_INLINE_TAGS = _SKIPPED_TAGS | {"a", "span", "small", "ins"}
# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Keywords commonly found in class names, ids and roles.
_ADVERT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts promo sponsor
    sponsored""".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Ambiguous keywords that can also be the topic of a content section.
_TOPIC_WORDS = frozenset("discussion search".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _COMMENT_WORDS,
    _TOPIC_WORDS,
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog disclaimer foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup recommended related share sharing sidebar
    signup social subscribe toolbar topbar widget""".split(),
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_PROSE_TAGS = frozenset("p pre blockquote".split())
_UNFINISHED_SENTENCE = re.compile(r"[^\s.!?…]\s+\Z")


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet. Inline and skipped elements have no ``kind``.

    Attributes:
        is_aside: Whether it is an inline element with a boilerplate name, or is nested in one.
        may_be_chapter: Whether it is marked as boilerplate only by a name that may be its topic.
        is_term: Whether it becomes a term. If not, it shares its parent's ``body``.
        depth: The number of open terms, including its own and the page's.
        deep_kinds: The kinds of the open terms nested deeper than ``_MAX_DEPTH``.
        beside: The body that collects boilerplate terms past that depth, flattened into siblings.
    """

    tag: str
    kind: str | None
    key: str = ""
    body: list[Term] = field(default_factory=list)
    is_unread: bool = False
    is_link: bool = False
    is_in_content: bool = False
    is_aside: bool = False
    depth: int = 1
    deep_kinds: tuple[str, ...] = ()
    beside: list[Term] | None = None
    is_term: bool = False
    may_be_chapter: bool = False

    def child(self, tag: str) -> _OpenElement:
        """Create a child element that inherits this element's flags."""
        flags = (self.is_unread, self.is_link, self.is_in_content, self.is_aside)
        return _OpenElement(
            tag, None, "", self.body, *flags, self.depth, self.deep_kinds, self.beside
        )

    def has_room_for(self, kind: str) -> bool:
        if kind == BOX:
            return self.depth < _MAX_PLAIN_DEPTH
        return kind == FURNITURE or kind not in self.deep_kinds

    def begin_term(self, key: str) -> None:
        if self.depth >= _MAX_DEPTH and self.kind not in self.deep_kinds:
            self.deep_kinds += (self.kind,)
            if self.kind == FURNITURE:
                self.beside = self.body
        self.key, self.body, self.depth, self.is_term = key, [], self.depth + 1, True


def parse_page(html: str | None) -> tuple[Term, list[str]]:
    """Parse a page into a wrapper that matches only that page and its text blocks in page order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end a block. Scripts, styles, comments, hidden elements, controls, menus,
    asides and footers are skipped.
    """
    parser = _PageParser()
    # The split yields each text segment followed by the four capture groups of the next match.
    parts = _MARKUP.split((html or "").removeprefix("\ufeff"))
    for i in range(0, len(parts) - 1, 5):
        text, _, is_end_tag, tag, attributes = parts[i : i + 5]
        if text:
            parser.add_text(text)
        if tag and is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish(), parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open = [_OpenElement("", BOX, "page")]
        # Each tag's indices in ``_open``, so lookup cost does not grow with nesting depth.
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = self._plain_chars = 0
        # The block's fragment and link character counts, up to its last text outside an aside.
        self._running = (0, 0)
        self._follows_break = False

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_unread:
            is_blank = not text or text.isspace()
            if current.is_link:
                self._linked += len(text.strip())
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._follows_break &= is_blank
            if not (current.is_aside or is_blank):
                self._running = (len(self._pieces), self._linked)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG:
            self._end_implied_by(tag)
            self._enter(tag, attributes)
        elif tag in ("br", "hr"):
            self._add_break(tag)
        elif tag == "a" or (
            tag in _TRACKED_INLINE_TAGS and not attributes.endswith("/")
        ):
            self._enter(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _KIND_BY_TAG:
            if not self._close(_HEADINGS if tag in _HEADINGS else (tag,)):
                self._end_block()
        elif tag in _SKIPPED_TAGS:
            self._close((tag,))
        elif tag in _TRACKED_INLINE_TAGS:
            self._close((tag,), shields=_KIND_BY_TAG)

    def finish(self) -> Term:
        self._close_from(1)
        self._end_block()
        return _unwrap_boilerplate(
            Term(BOX, "page", tuple(self._open[0].body)), self._plain_chars
        )

    def _enter(self, tag: str, attributes: str) -> None:
        if self._open[-1].is_unread:
            element = _OpenElement(tag, None, is_unread=True)
        elif tag in _SKIPPED_BLOCK_TAGS:
            self._end_block()
            element = _OpenElement(tag, None, is_unread=True)
        else:
            element = self._opened(tag, attributes)
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def _opened(self, tag: str, attributes: str) -> _OpenElement:
        names = (
            _parse_element_names(attributes)
            if attributes and _RELEVANT_ATTRIBUTE.search(attributes)
            else _EMPTY_NAMES
        )
        words = names.words
        kind = _KIND_BY_TAG.get(tag)
        element = self._open[-1].child(tag)
        is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(words)
        element.is_unread = names.is_hidden or tag in _SKIPPED_TAGS
        if kind and not element.is_unread:
            self._end_block()
            if is_boilerplate and tag not in _NON_BOILERPLATE_TAGS:
                is_content_box = element.is_in_content and kind == BOX
                kind, element.may_be_chapter = (
                    FURNITURE,
                    is_content_box and names.may_be_topic(tag),
                )
            elif kind == BOX and not _CONTENT_WORDS.isdisjoint(words):
                kind = MAIN
            element.kind = kind
            element.is_in_content |= kind in (ARTICLE, MAIN)
            if element.has_room_for(kind):
                element.begin_term(".".join([tag, *sorted(words)]) if words else tag)
        else:
            if is_boilerplate and not self._places["pre"]:
                element.is_aside = True
                element.is_unread |= not _ADVERT_WORDS.isdisjoint(words)
            element.is_link |= tag == "a" and "href" in attributes.lower()
        return element

    def _add_break(self, tag: str) -> None:
        if not self._open[-1].is_unread:
            if tag == "hr" or self._follows_break:
                self._end_block()
            self._pieces.append(" ")
            self._follows_break = True

    def _end_implied_by(self, tag: str) -> None:
        if any(map(self._places.get, _TAGS_CLOSED_BY_BLOCKS)):
            self._close(_TAGS_CLOSED_BY_BLOCKS, _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags: Collection[str], shields: Collection[str] = ()) -> bool:
        """Close the innermost element in ``tags``, unless one of ``shields`` is open inside it."""
        index = len(self._open) - 1
        if self._open[index].tag not in tags:
            index = self._innermost(tags)
            if not index or self._innermost(shields) > index:
                return False
        self._close_from(index)
        return True

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [indices[-1] for indices in map(self._places.get, tags) if indices],
            default=0,
        )

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            if self._open[-1].kind:
                self._end_block()
            element, parent = self._open.pop(), self._open[-1]
            self._places[element.tag].pop()
            if element.is_term and element.body:
                for term in self._without_article_header(_element_to_term(element)):
                    is_too_deep = term.kind == FURNITURE and parent.beside is not None
                    (parent.beside if is_too_deep else parent.body).append(term)

    def _without_article_header(self, term: Term) -> list[Term]:
        """Replace an article's header with the headline and lead paragraphs it contains, if any."""

        def iter_prose(parent: Term) -> Iterator[Term]:
            for child in parent.body:
                if child.kind in (TITLE, PARAGRAPH):
                    yield child
                elif child.kind in (BOX, MAIN):
                    yield from iter_prose(child)

        if (
            term.kind == FURNITURE
            and "header" in term.key
            and self._open[-1].is_in_content
        ):
            return list(iter_prose(term)) or [term]
        return [term]

    def _end_block(self) -> None:
        """Flush the current text block, dropping a trailing aside unless it ends a sentence."""
        if self._pieces:
            fragments, (end, link_chars) = self._pieces, self._running
            if end < len(fragments) and _UNFINISHED_SENTENCE.search(
                "".join(fragments[:end])
            ):
                end, link_chars = len(fragments), self._linked
            if text := _collapse_whitespace("".join(fragments[:end])):
                link_chars = min(link_chars, len(text))
                stats = (
                    len(text) - link_chars,
                    link_chars,
                    zlib.crc32(text.encode()),
                    (len(self.blocks),),
                )
                self._open[-1].body.append(Term(TEXT, TEXT, (), False, 1, *stats))
                self._plain_chars += len(text) - link_chars
                self.blocks.append(text)
            self._pieces, self._linked, self._running, self._follows_break = (
                [],
                0,
                (0, 0),
                False,
            )


def _collapse_whitespace(text: str) -> str:
    # Fast path: the ASCII space is the only printable whitespace character.
    is_collapsed = "  " not in text and text.isprintable()
    return text.strip() if is_collapsed else " ".join(text.split())


def _element_to_term(element: _OpenElement) -> Term:
    kind = element.kind
    if element.may_be_chapter and element.depth <= _MAX_PLAIN_DEPTH:
        texts = [
            text
            for child in element.body
            if child.tag in _PROSE_TAGS
            for text in child.body
        ]
        kind = BOX if any(text.plain > text.linked for text in texts) else kind
    # Identify an unnamed container by a hash of its first child's key.
    is_unnamed = kind == BOX and element.key == element.tag
    suffix = f"{zlib.crc32(element.body[0].key.encode()):x}" if is_unnamed else kind[0]
    return Term(kind, f"{element.key}>{suffix}", tuple(element.body))


class _ElementNames(NamedTuple):
    """An element's name tokens (all, from its id, and from other attributes) and hidden flag."""

    words: frozenset[str] = frozenset()
    of_id: frozenset[str] = frozenset()
    of_role: frozenset[str] = frozenset()
    is_hidden: bool = False

    def may_be_topic(self, tag: str) -> bool:
        """Return whether the element's boilerplate keywords could just describe its topic.

        A section's id is often a slug of its heading, like ``social-history``.
        """
        is_slug = bool(self.of_id - _BOILERPLATE_WORDS) and self.of_id.isdisjoint(
            _COMMENT_WORDS
        )
        relevant_words = self.of_role if tag == "section" and is_slug else self.words
        return relevant_words & _BOILERPLATE_WORDS <= _TOPIC_WORDS


_EMPTY_NAMES = _ElementNames()


def _parse_element_names(attributes: str) -> _ElementNames:
    id_words = set()
    role_words = set()
    is_hidden = False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            words = map(str.lower, _NAME_PART.findall(_IGNORED_NAME.sub("", value)))
            (id_words if name == "id" else role_words).update(words)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    return _ElementNames(
        *map(frozenset, (id_words | role_words, id_words, role_words)), is_hidden
    )


def _unwrap_boilerplate(term: Term, page_chars: int) -> Term:
    """Reclassify boilerplate that wraps the main content, such as a page-wide form, as ``BOX``."""
    if term.kind == FURNITURE and term.tag in ("div", "form", "section", "article"):
        if _has_content(term) and 2 * _count_chars(term) > page_chars:
            term = term._replace(kind=BOX, key=f"{term.key}>frame")
    if term.kind not in (BOX, MAIN):
        return term
    return term._replace(
        body=tuple([_unwrap_boilerplate(child, page_chars) for child in term.body])
    )


def _count_chars(term: Term) -> int:
    return term.plain + sum(map(_count_chars, term.body))


def _has_content(term: Term) -> bool:
    return term.tag in ("h1", "main") or any(map(_has_content, term.body))

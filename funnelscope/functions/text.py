"""Normalize free text for case-, accent- and whitespace-insensitive matching."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from funnelscope.functions.columns import ColumnOrName, as_column

# Separates the values of a multiple-choice card field.
MULTI_VALUE_SEPARATOR = " | "

# Unicode whitespace, excluding four control characters that str.isspace() also accepts.
_WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

_ACCENT_PATTERN = r"[\u0300-\u036f]"
_LATIN_ACCENTS_PATTERN = rf"{_ACCENT_PATTERN}(?<=\p{{IsLatin}}.){_ACCENT_PATTERN}*"


def _is_latin(char: str) -> bool:
    return unicodedata.name(char, "").startswith("LATIN")


def _build_unaccent_map() -> dict[str, str]:
    """Map each precomposed Latin letter to its unaccented base letter."""
    nfd_forms = {
        chr(code): unicodedata.normalize("NFD", chr(code))
        for code in range(0xC0, 0x2130)
    }
    return {
        char: decomposed[0]
        for char, decomposed in nfd_forms.items()
        if len(decomposed) > 1 and _is_latin(decomposed[0])
    }


_UNACCENT_MAP = _build_unaccent_map()
_ACCENTED = "".join(_UNACCENT_MAP)
_UNACCENTED = "".join(_UNACCENT_MAP.values())


def search_key(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents from Latin letters, preserving whitespace and nulls."""
    unaccented = translate(text, _ACCENTED, _UNACCENTED)
    return lower(regexp_replace(unaccented, _LATIN_ACCENTS_PATTERN, ""))


def normalize_text(text: ColumnOrName) -> Column:
    """Build a match key: :func:`search_key` with whitespace collapsed and trimmed; '' for null."""
    text = as_column(text)
    unaccented = translate(
        text, _ACCENTED + _WHITESPACE_CHARS, _UNACCENTED + " " * len(_WHITESPACE_CHARS)
    )
    cleaned = regexp_replace(unaccented, f" (?= )|{_LATIN_ACCENTS_PATTERN}", "")
    is_clean_ascii = text.rlike(r"\A(?: ?[!-~]++)*+ ?\z")
    return trim(lower(coalesce(when(~is_clean_ascii, cleaned), text, lit(""))))


def search_key_str(text: str) -> str:
    """Pure-Python equivalent of :func:`search_key` for config values."""
    unaccented = "".join(_UNACCENT_MAP.get(char, char) for char in text)
    return re.sub(
        f"(.){_ACCENT_PATTERN}+",
        lambda m: m[1] if _is_latin(m[1]) else m[0],
        unaccented,
    ).lower()


def normalize_str(text: str | None) -> str:
    """Pure-Python equivalent of :func:`normalize_text` for config values."""
    return re.sub(f"[{_WHITESPACE_CHARS}]+", " ", search_key_str(text or "")).strip(" ")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    # Trimming is slow, so skip it when the text starts with a visible ASCII character.
    has_ascii_start = as_column(text).between("!", "~")
    trimmed = when(has_ascii_start, as_column(text)).otherwise(
        ltrim(text, lit(_WHITESPACE_CHARS))
    )
    return coalesce(trimmed, lit("")) == ""


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def split_values(text: ColumnOrName) -> Column:
    """Split a multiple-choice field into its raw values."""
    return split(text, re.escape(MULTI_VALUE_SEPARATOR))


def split_normalized_values(text: ColumnOrName) -> Column:
    """Split a multiple-choice field into distinct normalized values, dropping blanks."""
    return array_remove(
        array_distinct(transform(split_values(text), normalize_text)), ""
    )


def slugify(text: ColumnOrName) -> Column:
    """Convert text to a path-safe slug: 'René  Paz (2)' becomes 'rene_paz_2'."""
    return btrim(regexp_replace(normalize_text(text), "[^a-z0-9]+", "_"), lit("_"))

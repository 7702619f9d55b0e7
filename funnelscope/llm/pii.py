"""PII detection and redaction.

For each PII type, a regex finds candidate spans, a validator (a checksum, if the type has one)
filters them, and surrounding context words raise or lower the confidence score.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

_SPANS_SQL = "array<struct<kind:string,start:long,end:long,score:double>>"
_SPANS_ARROW = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.25

# Context words that usually indicate a non-personal identifier, such as an order number.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build commit example invoice isbn order release serial sku ticket tracking version".split()
)
_WORD = regex.compile(r"\p{L}+")

# Alphabet of the Mexican personal ID code (CURP). A character's index is its checksum value.
_CURP_ALPHABET = "0123456789ABCDEFGHIJKLMNÑOPQRSTUVWXYZ"

Span = tuple[str, int, int, float]


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(text: str) -> bool:
    """Check for a payment card number: 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)[::-1]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(text: str) -> bool:
    """Check that the text has a valid IBAN length and mod-97 checksum."""
    iban = text.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _is_curp(text: str) -> bool:
    total = sum(
        _CURP_ALPHABET.index(char) * (18 - i) for i, char in enumerate(text[:17])
    )
    return (total + int(text[17])) % 10 == 0


def _is_clabe(text: str) -> bool:
    total = sum(
        digit * (3, 7, 1)[i % 3] for i, digit in enumerate(_extract_digits(text[:17]))
    )
    return (total + int(text[17])) % 10 == 0


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _has_phone_length(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


@dataclass(frozen=True)
class Recognizer:
    """Detection and scoring rules for one PII type.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans.
        clue: Short RE2 prefilter that matches within every valid span. Texts that do not match it
            are skipped.
        confirm: Validator function. A rejected match is dropped and its substrings are not retried.
        score: Base score of a validated span, before context adjustments.
        context: Space-separated lowercase words that raise the score by ``SUPPORT``.
        is_always_kept: Whether to report validated spans regardless of their score.
    """

    kind: str
    pattern: str
    clue: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    is_always_kept: bool = False

    def spans(self, text: str, min_score: float) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                score = self._score_between(
                    text[max(start - CONTEXT_CHARS, 0) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                if self.is_always_kept or score >= min_score:
                    yield self.kind, start, end, score

    def _score_between(self, before: str, after: str) -> float:
        words = set(_WORD.findall(f"{before} {after}".lower()))
        boost = 0 if words.isdisjoint(self.context.split()) else SUPPORT
        penalty = 0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else DOUBT
        return round(min(max(self.score + boost - penalty, 0.0), 1.0), 2)


_PHONE_CONTEXT_WORDS = (
    "call cell celular fax mobile phone tel telefon teléfono téléphone whatsapp"
)
_ADDRESS_CONTEXT_WORDS = "address adresse client host ip login server"
_ACCOUNT_CONTEXT_WORDS = (
    "account banco bank banque clabe compte cuenta iban konto transfer transferencia"
)

# The lookbehinds in the email and ip patterns do not affect the matches. They stop the engine from
# retrying at every character of a run that has already failed, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        clue=r"@[A-Za-z0-9-]+\.",
        confirm=bool,
        score=0.85,
        context="contact correo courriel email kontakt mail write",
        is_always_kept=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue=r"[0-9]\.[0-9]+\.[0-9]",
        confirm=_is_ipv4,
        score=0.6,
        context=_ADDRESS_CONTEXT_WORDS,
        is_always_kept=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9]++)++",
        clue=r"[0-9]([ -]?[0-9]){11}",
        confirm=passes_luhn,
        score=0.65,
        context="amex card carte credit debit karte mastercard payment tarjeta visa",
        is_always_kept=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        confirm=_has_phone_length,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        is_always_kept=True,
    ),
    Recognizer(
        kind="iban",
        pattern=(
            r"\b[A-Z]{2}[0-9]{2}"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b"
        ),
        clue=r"[A-Z]{2}[0-9]{2}",
        confirm=passes_mod97,
        score=0.8,
        context=_ACCOUNT_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="clabe",
        pattern=r"\b[0-9]{18}\b",
        clue=r"[0-9]{18}",
        confirm=_is_clabe,
        score=0.3,
        context=_ACCOUNT_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="curp",
        pattern=r"\b[A-Z]{4}[0-9]{6}[HMX][A-Z]{5}[A-Z0-9][0-9]\b",
        clue=r"[0-9]{6}[HMX]",
        confirm=_is_curp,
        score=0.8,
        context="clave curp población",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue=r"[0-9]-[0-9]{2}-[0-9]{4}",
        confirm=_is_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+(-]|[0-9)][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue=r"[0-9]{3}[ .-][0-9]{4}",
        confirm=_has_phone_length,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        clue=r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        confirm=_is_ipv6,
        score=0.5,
        context=_ADDRESS_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` array column with the spans detected in each text, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``score`` from 0 to 1. Spans are sorted by start, then by recognizer order, and different kinds
    may overlap. Null and empty texts have no spans. Texts are scanned in linear time without
    truncation. Each row is processed independently, including duplicates.
    """
    prefilter_pattern = "|".join(f"(?:{recognizer.clue})" for recognizer in recognizers)

    def detect_spans(texts: pa.Array) -> pa.Array:
        results: list[list[Span]] = [[] for _ in range(len(texts))]
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        )
        candidates = texts.take(row_indices)
        for recognizer in recognizers:
            is_match = pc.match_substring_regex(candidates, recognizer.clue)
            for idx, text in zip(
                row_indices.filter(is_match), candidates.filter(is_match)
            ):
                results[idx.as_py()] += recognizer.spans(text.as_py(), min_score)
        return pa.array(
            [sorted(spans, key=lambda s: s[1]) for spans in results], _SPANS_ARROW
        )

    return docs.withColumn("pii", arrow_udf(detect_spans, _SPANS_SQL)("text"))


def redact(pii_df: DataFrame) -> DataFrame:
    """Replace each ``pii`` span in ``text`` with ``[KIND]``, merging overlaps under the first kind.

    Null texts stay null. Span offsets still refer to the original text.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return pii_df.withColumn("text", arrow_udf(redact_batch, "string")("text", "pii"))


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])

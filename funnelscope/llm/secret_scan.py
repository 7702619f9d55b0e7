"""Secret detection and masking.

Matches of three fixed patterns are always reported. Other strings are candidates if they follow a
keyword such as ``key`` or ``bearer``, start with a known token prefix, or appear in URL userinfo or
a private key block. Each candidate is scored by compressing its context with and without it, using
Zstandard with a dictionary of identifiers. Names, placeholders and code references add fewer
compressed bytes than their reversed strings. Randomly generated secrets add about as many bytes in
either direction and are reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, make_valid_utf8

from funnelscope.llm.arrays import flatten_bytes, iter_chunk_slices
from funnelscope.llm.frames import store
from funnelscope.llm.words import split_words
from funnelscope.session import scratch_scope

NOVEL = "novel"

# Secret kinds that are always reported, mapped to (pattern, minimum value length).
FIXED_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}

# Keywords that typically precede a credential.
_SENSITIVE_WORDS = """
    apikey auth authorization bearer clave cookie credential key passphrase passwd password
    passwort pwd salt secret session signature token
    """.split()

# Documented prefixes of common access tokens; the last one is the JSON Web Token prefix.
# Placeholders use them too, so they are treated as context and excluded from the novelty score.
_ISSUER_PREFIXES = """
    AIza ASIA gho_ ghp_ ghr_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- sk_live_
    xapp- xoxb- xoxp- eyJ
    """.split()

# Common words in source code, configuration and placeholders that a prose corpus may lack.
COMMON_IDENTIFIERS = """
    access account address admin application authentication cache certificate change client config
    configuration connection context create current database default development directory dummy
    enabled encryption endpoint environ environment example expiration factory field file generate
    getenv handler header here identifier index insert internal length local manager message
    module name number object options parameter path placeholder primary private process
    production property provider public redacted refresh replace request required resource
    response result sample server service settings storage store string system test timeout update
    user username validate value variable your 0123456789 abcdefghijklmnopqrstuvwxyz
    """.split() + _SENSITIVE_WORDS

# Maximum distance from an identifier containing a sensitive keyword to the start of a candidate.
_CONTEXT_CHARS = 40

_ANY_SENSITIVE = "|".join(_SENSITIVE_WORDS)
_ANY_PREFIX = "|".join(_ISSUER_PREFIXES)
_ISSUER = re.compile(f"(?:{_ANY_PREFIX})?")
_SENSITIVE_NAME = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:{_ANY_SENSITIVE})s?)(?![a-z])\w*",
    re.ASCII,
)
_CANDIDATE_STRING = re.compile(r"[\w+/~!@#$%^&*-]+(?:\.[\w+/~!@#$%^&*-]+)*=*", re.ASCII)
_EMBEDDED_SECRET_PATTERNS = (
    re.compile(r"://[^\s:/@]*:([^\s:/@]+)@"),
    re.compile(r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*)"),
    re.compile(
        rf"(?<![\w-])((?:{_ANY_PREFIX})[\w-]{{16,}}(?:\.[\w-]{{16,}})*)", re.ASCII
    ),
)

# Patterns for identifiers without digits and for their snake_case or camelCase words.
_IDENTIFIER = re.compile(r"\b[A-Za-z_]+\b", re.ASCII)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_LENGTH_RANGE = range(3, 17)

# Texts that do not match this pattern cannot produce any spans and are skipped.
_PREFILTER_PATTERN = (
    rf"(?i:{_ANY_SENSITIVE})|AKIA|[0-9a-f]{{24}}|://[^/@ ]*:|{_ANY_PREFIX}"
)

_SPANS_SQL = (
    "array<struct<kind:string,start:long,end:long,value_start:long,novelty:double>>"
)
_SPANS_ARROW = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(("start", "end", "value_start"), pa.int64()),
            "novelty": pa.float64(),
        }
    )
)

# Use the most thorough match search, with a minimum match length of three bytes.
_COMPRESSION_LEVEL = 19
_COMPRESSION_PARAMS = {
    "min_match": 3,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
}

_CHUNK_BYTES = 16 << 20

Span = tuple[str, int, int, int, float]


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for classifying a candidate as incompressible.

    Attributes:
        min_novelty: Minimum ratio of compressed bytes added by the candidate to those added by its
            reverse. Both have the same characters, so the ratio is independent of the alphabet.
        min_bytes: Minimum number of compressed bytes the candidate must add.
        context_chars: Number of characters on each side to compress with the candidate.
    """

    min_novelty: float = 0.9
    min_bytes: int = 12
    context_chars: int = 256

    def admits(self, added_bytes: int, novelty: float) -> bool:
        return added_bytes >= self.min_bytes and novelty >= self.min_novelty


def build_identifier_dictionary(docs: DataFrame, max_words: int = 4_000) -> list[str]:
    """Return the most frequent words of 3 to 16 ASCII letters across the corpus.

    Ties are broken alphabetically. Strings with digits are excluded so that a key leaked into many
    documents does not end up in the dictionary. Null and empty texts are ignored.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in batches:
            for chunk in iter_chunk_slices(flatten_bytes(texts)[1], _CHUNK_BYTES):
                counts = pc.value_counts(split_words(texts[chunk])[0])
                is_word = pc.match_substring_regex(
                    counts.field("values"), "^[a-z]{3,16}$"
                )
                yield pa.record_batch(
                    counts.filter(is_word).flatten(), ["word", "uses"]
                )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word binary, uses long"
    )
    with scratch_scope():
        totals = store(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
        )
        # Find the frequency cutoff first; otherwise every partition would send its own top N words.
        histogram = totals.groupBy("uses").count().orderBy(desc("uses")).take(max_words)
        ranks = accumulate(num_words for _, num_words in histogram)
        cutoff = next(
            (freq for (freq, _), rank in zip(histogram, ranks) if rank >= max_words), 0
        )
        top_words = totals.where(col("uses") >= cutoff).orderBy(desc("uses"), "word")
        return [bytes(row.word).decode() for row in top_words.take(max_words)]


class SecretScanner:
    """Scans one text at a time for secrets."""

    def __init__(self, identifiers: list[str], rule: NoveltyRule) -> None:
        self._rule = rule
        case_variants = (
            fn(word) for fn in (str.upper, str.title) for word in COMMON_IDENTIFIERS
        )
        # Back-references to the end of the dictionary are cheapest, so frequent words go last.
        content = "_".join([*reversed(identifiers), *case_variants]).encode()
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS, write_content_size=False
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        # Prefix every frame with these words, since very short frames are stored uncompressed.
        self._opening = "_".join(COMMON_IDENTIFIERS)

    def spans(self, text: str) -> list[Span]:
        results, covered = [], bytearray(len(text))
        for kind, (pattern, min_length) in FIXED_KINDS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span("value")
                if end - start >= min_length:
                    _, novelty = self.measure(text, start, end)
                    results.append((kind, match.start(), end, start, novelty))
                    covered[start:end] = b"\1" * (end - start)
        vocab = _Vocabulary(text)
        for start, end in _iter_candidate_spans(text):
            if end - start >= self._rule.min_bytes and 0 in covered[start:end]:
                prefix_end = _ISSUER.match(text, start, end).end()
                added_bytes, novelty = self.measure(text, prefix_end, end)
                if self._rule.admits(added_bytes, novelty) and (
                    shared_words := vocab.shared(start, end)
                ):
                    added_bytes, novelty = self.measure(
                        text, prefix_end, end, shared_words
                    )
                if self._rule.admits(added_bytes, novelty):
                    results.append((NOVEL, start, end, start, novelty))
                    covered[start:end] = b"\1" * (end - start)
        return sorted(results, key=lambda span: span[1])

    def measure(
        self, text: str, start: int, end: int, shared_words: str = ""
    ) -> tuple[int, float]:
        """Return the compressed bytes ``text[start:end]`` adds to its context, and its novelty.

        Other occurrences of the value are blanked out so that repeated secrets are still detected.
        ``shared_words`` holds words from elsewhere in the text to include in the context.
        """
        value = text[start:end]
        window = self._rule.context_chars
        padded_window = window + len(value)
        before = text[max(0, start - padded_window) : start].replace(
            value, " " * len(value)
        )
        after = text[end : end + padded_window].replace(value, " " * len(value))
        context = f"{self._opening}{shared_words}\n{after[:window]}\n{before[max(0, len(before) - window) :]}"
        baseline_size, forward_size, reversed_size = (
            len(self._compressor.compress((context + suffix).encode()))
            for suffix in ("", value, value[::-1])
        )
        added_bytes = max(0, forward_size - baseline_size)
        return added_bytes, min(
            1.0, added_bytes / max(1, reversed_size - baseline_size)
        )


class _Vocabulary:
    """Lazily computed word counts for the identifiers in one text."""

    def __init__(self, text: str) -> None:
        self._text = text

    def shared(self, start: int, end: int) -> str:
        """Return the span's identifiers, keeping only words also used in other identifiers."""
        value = self._text[start:end]
        span_counts = self._count(value)

        def keep_if_shared(match: re.Match) -> str:
            return (
                match[0]
                if self._uses[match[0].lower()] > span_counts[match[0].lower()]
                else " "
            )

        return "".join(
            f" {_WORD.sub(keep_if_shared, name)}" for name in _IDENTIFIER.findall(value)
        )

    @cached_property
    def _uses(self) -> Counter[str]:
        return self._count(self._text)

    @staticmethod
    def _count(text: str) -> Counter[str]:
        """Count words across distinct identifiers, so a repeated identifier counts only once."""
        words = _WORD.findall(" ".join(set(_IDENTIFIER.findall(text))))
        return Counter(
            word.lower() for word in words if len(word) in _WORD_LENGTH_RANGE
        )


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield offsets of strings in a sensitive context, without rescanning overlapping windows."""
    for pattern in _EMBEDDED_SECRET_PATTERNS:
        yield from (match.span(1) for match in pattern.finditer(text))
    position = 0
    for keyword in _SENSITIVE_NAME.finditer(text):
        position = max(position, keyword.end())
        limit = keyword.end() + _CONTEXT_CHARS
        while candidate := _CANDIDATE_STRING.search(text, position, limit):
            position = _CANDIDATE_STRING.match(text, candidate.start()).end()
            yield candidate.start(), position


def find_secrets(
    docs: DataFrame,
    identifiers: list[str] | None = None,
    rule: NoveltyRule = NoveltyRule(),
) -> DataFrame:
    """Add a ``secrets`` array column with the spans detected in each text. Texts are not shuffled.

    Each span has a ``kind`` (one of ``FIXED_KINDS``, or ``novel``), ``start`` and exclusive ``end``
    offsets in code points, a ``value_start`` offset where the value begins after its name, and a
    ``novelty`` score from 0 to 1. Spans are sorted by start, then by kind in the order above, and
    different kinds may overlap. Null and empty texts have no spans. Texts are scanned in linear
    time without truncation. Identical texts produce identical spans.

    Args:
        identifiers: Words for the compression dictionary, most frequent first. Defaults to running
            :func:`build_identifier_dictionary` on ``docs``, which requires an extra scan.
    """
    dictionary_words = (
        build_identifier_dictionary(docs) if identifiers is None else identifiers
    )

    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(dictionary_words, rule)
        for texts in batches:
            results: list[list[Span]] = [[] for _ in range(len(texts))]
            for idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ).to_pylist():
                results[idx] = scanner.spans(texts[idx].as_py())
            yield pa.array(results, _SPANS_ARROW)

    return docs.withColumn(
        "secrets", arrow_udf(detect_spans, _SPANS_SQL)(make_valid_utf8("text"))
    )


def mask_secrets(secrets_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the value of each ``secrets`` span in ``text``, merging overlaps into a single mask.

    Prefixes such as ``password =`` are preserved and null texts stay null. Span offsets still refer
    to the original text.
    """

    def mask_text(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans:
            return text
        parts, position = [], 0
        for start, end in sorted((span["value_start"], span["end"]) for span in spans):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    masked_text = arrow_udf(mask_batch, "string")(make_valid_utf8("text"), "secrets")
    return secrets_df.withColumn("text", masked_text)

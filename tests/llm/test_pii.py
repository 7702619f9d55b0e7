"""All addresses, numbers and codes here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm.pii import RECOGNIZERS, find_pii, redact
from funnelscope.llm.queries import pii_spans
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    read_sample_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub(r"[^0-9]", "", candidate)
        if kind == "card":
            luhn_digits = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


def detect_spans(text: str, recognizers=RECOGNIZERS) -> list[tuple]:
    spans_per_recognizer = (
        r.spans(text, 0.5) for r in recognizers if re.search(r.clue, text)
    )
    return sorted(
        (span for spans in spans_per_recognizer for span in spans),
        key=lambda span: span[1],
    )


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_.@+- (0é", "a@b.c", "1.2.", "256", "0000", "18 ", "+0000000"]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in detect_spans(text, RECOGNIZERS[:4])
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("4111 1111 1111 1111", [("card", 0.65)]),
        ("my Visa 4111 1111 1111 1111", [("card", 1.0)]),
        ("order 4111 1111 1111 1111", [("card", 0.4)]),
        ("card 4111 1111 1111 1112", []),
        ("GB82 WEST 1234 5698 7654 32", [("iban", 0.8)]),
        ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", [("iban", 0.8)]),
        ("IBAN GB82WEST12345698765433", []),
        ("CLABE 032180000118359719", [("clabe", 0.65)]),
        ("032180000118359719", []),
        ("XEXX010101HNEXXXA4", [("curp", 0.8)]),
        ("XEXX010101HNEXXXA7", []),
        ("SSN: 123-45-6789", [("ssn", 0.75)]),
        ("SSN: 666-45-6789, or part 123-45-6789", [("ssn", 0.75)]),
        ("part 123-45-6789", []),
        ("call (212) 555-0142", [("local_phone", 0.65)]),
        ("call +1 (212) 555-0142", [("phone", 0.95)]),
        ("host 2001:db8::1 at 12:30:45", [("ipv6", 0.85)]),
    ],
)
def test_validates_checksums_and_adjusts_scores_by_context(text, expected):
    assert [(kind, score) for kind, _, _, score in detect_spans(text)] == expected


def test_sample_data_spans_match_reference_patterns(spark, data_root):
    rows_by_id = {
        row.doc_id: row for row in pii_spans(spark, data_root / "sf0.01").collect()
    }
    for doc in read_sample_rows(data_root, "documents"):
        spans, row = reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
    assert all(
        any(row[f"n_{kind}"] for row in rows_by_id.values())
        for kind in REFERENCE_PATTERNS
    )


def test_redacts_edge_case_rows(spark):
    filler = "a" * 500_000 + " " + "1" * 500_000 + " x " + "1 " * 250_000
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 ana@mail.example"),
        (4, filler + "at 10.0.0.1 b@c.de"),
    ]
    rows += [(5, "+4222222222222 ok")] * 2
    result = redact(
        find_pii(with_conflicting_columns(documents(spark, rows), "pii"))
    ).collect()
    assert [row.text for row in result] == [
        *(None, "", "😀 [EMAIL]", filler + "at [IP] [EMAIL]"),
        *["[PHONE] ok"] * 2,
    ]
    assert result[2].pii[0][:3] == ("email", 2, 18) and preserves_conflicting_columns(
        result
    )
    assert [span.kind for span in result[4].pii] == ["phone", "card"]
    assert find_pii(documents(spark, [])).collect() == []

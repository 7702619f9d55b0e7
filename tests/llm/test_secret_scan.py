"""Secret scans. Every key, token and password here is made up for the test and opens nothing."""

import base64
import random
import re
import string
import uuid
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelscope.llm.queries import secret_spans
from funnelscope.llm.secret_scan import (
    NOVEL,
    NoveltyRule,
    SecretScanner,
    find_secrets,
    build_identifier_dictionary,
    mask_secrets,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize,
)

SCANNER = SecretScanner([], NoveltyRule())

CODE_TEMPLATE = "def connect(host, retries=3):\n    client = Client(host)\n    {}\n    return client\n"


def reference_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(text, scanner=SCANNER):
    return [
        text[start:end] for kind, start, end, *_ in scanner.spans(text) if kind == NOVEL
    ]


def generate_secrets(seed):
    rng = random.Random(seed)
    return [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        ),
        base64.b64encode(rng.randbytes(rng.randint(16, 200))).decode(),
        rng.randbytes(20).hex().upper(),
        str(uuid.UUID(bytes=rng.randbytes(16))),
    ]


TEXT_FRAGMENTS = [
    "Token",
    "API_KEY",
    "apikey",
    "passwd",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "é",
    "\n",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "AKIA", "Q7Z2M4XW", "0a1b2c3d4e5f", "abc"]),
        max_size=25,
    )
)
def test_pattern_based_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in SCANNER.spans(text) if span[0] != NOVEL
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "line",
    [
        'signingKey = "{}"',
        "Authorization: Bearer {}",
        "DB_PWD={}",
        "the passphrase is {}.",
    ],
)
def test_detects_random_secrets_across_encodings(line):
    secrets = [secret for seed in range(50) for secret in generate_secrets(seed)]
    detected_count = sum(
        secret in find_novel_secrets(CODE_TEMPLATE.format(line.format(secret)))
        for secret in secrets
    )
    assert detected_count >= 0.97 * len(secrets)


@pytest.mark.parametrize(
    "value",
    [
        "YOUR_SECRET_ACCESS_KEY",
        "settings.database_password",
        "getAuthenticationProvider",
        "/etc/application/private.pem",
        "0123456789abcdefghij",
        "x" * 40,
    ],
)
def test_ignores_identifiers_and_placeholders(value):
    assert (
        find_novel_secrets(CODE_TEMPLATE.format(f"signing_key = {value}"))
        == find_novel_secrets(f"signing_key = {value}")
        == []
    )


def test_novel_secret_detection_requires_sensitive_context():
    secret = generate_secrets(1)[0]
    pem_body = f"{generate_secrets(2)[0]}\n{generate_secrets(3)[0]}"
    for benign_text in (
        f"commit {secret}",
        f"monkey = {secret}",
        f"key {'word ' * 20}{secret}",
    ):
        assert find_novel_secrets(benign_text) == []
    assert find_novel_secrets(f"postgres://app:{secret}@db.example.com") == [secret]
    assert find_novel_secrets(
        f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----"
    ) == [pem_body]
    assert find_novel_secrets(f"old_key = {secret}\nnew_key = {secret}") == [
        secret,
        secret,
    ]


def test_ignores_identifiers_seen_in_nearby_code_or_dictionary():
    words = ["zorblax", "quintufy", "wimbleq"]
    line = f"cache_key = {'_'.join(words)}"
    assert find_novel_secrets(line) == ["_".join(words)]
    assert find_novel_secrets(f"def zorblax(quintufy, wimbleq):\n    {line}") == []
    assert find_novel_secrets(line, SecretScanner(words, NoveltyRule())) == []


def test_ignores_identifiers_seen_elsewhere_in_text_but_detects_repeated_secrets():
    padding = "pass\n" * 500
    for name in ("zorblax_quintufy_wimbleq", "ZorblaxQuintufyWimbleq"):
        assert find_novel_secrets(f"{padding}cache_key = {name}") == [name]
        assert (
            find_novel_secrets(
                f"def zorblax(quintufy, wimbleq):\n{padding}cache_key = {name}"
            )
            == []
        )
    secret = "".join(random.Random(5).choices(string.ascii_letters, k=40))
    assert find_novel_secrets(f"print({secret})\n{padding}auth = {secret}") == [secret]


@pytest.mark.parametrize("prefix", ["ghp_", "sk-", "xoxb-", "AIza"])
def test_masks_provider_prefixed_secrets_without_other_context(spark, prefix):
    secret = prefix + generate_secrets(6)[0]
    texts = [
        f"I pasted {secret} here.",
        f"Use {prefix}{'x' * 36}.",
        f"A ta{secret} is no credit.",
    ]
    masked_df = mask_secrets(
        find_secrets(documents(spark, enumerate(texts)), [])
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        "I pasted [SECRET] here.",
        *texts[1:],
    ]


def test_identifier_dictionary_counts_all_texts_and_excludes_leaked_keys(spark):
    leaked_text = f"auth {generate_secrets(4)[2]}"
    texts = [
        None,
        "",
        *[leaked_text] * 50,
        *(random_text(seed % 7, 40, "abC") for seed in range(30)),
    ]
    docs_df = documents(spark, enumerate(texts)).repartition(3)
    word_counts = Counter(word.decode() for text in texts for word in tokenize(text))
    words = [word for word in word_counts if re.fullmatch("[a-z]{3,16}", word)]
    assert (
        build_identifier_dictionary(docs_df, 25)
        == sorted(words, key=lambda w: (-word_counts[w], w))[:25]
    )
    assert find_secrets(docs_df).where("size(secrets) = 1").count() == 50


def test_finds_and_masks_secrets_in_edge_case_rows(spark):
    secret = "3f" * 12
    long_text = f"{'ñ ' * 500_000}{'key ' * 50_000}"
    texts = [
        None,
        "",
        f"😀 token: '{secret}'",
        f"{long_text}passwd=hunter2",
        "hunter2 " * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, texts[2])]), "secrets"
    )
    masked_rows = mask_secrets(find_secrets(docs_df)).collect()
    assert preserves_conflicting_columns(masked_rows)
    assert {row.doc_id: row.text for row in masked_rows} == {
        **dict(enumerate(texts)),
        **dict.fromkeys((2, None), "😀 token: '[SECRET]'"),
        3: f"{long_text}passwd=[SECRET]",
    }
    spans = {row.doc_id: [span[:4] for span in row.secrets] for row in masked_rows}
    assert spans[2] == spans[None] == [("assign", 2, 34, 10), ("hex", 10, 34, 10)]
    assert find_secrets(documents(spark, [])).collect() == []


def test_sample_spans_match_reference_without_flagging_prose(spark, data_root):
    expected = {}
    for row in read_sample_rows(data_root, "documents"):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = map([kind for kind, *_ in spans].count, ("assign", "access", "hex"))
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected[row["doc_id"]] = (*counts, digest, serialized_spans)
    actual = secret_spans(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row[1:] for row in actual} == expected
    assert any(row.n_assign for row in actual)

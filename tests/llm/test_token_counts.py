import base64
import os
import subprocess
import sys
from collections import Counter
from itertools import pairwise

import pytest
import regex
import sentencepiece
import tokenizers

from funnelscope.llm.token_counts import (
    BYTE_BPE_PATTERN,
    WORD_TOKENIZER,
    TokenRollup,
    count_tokens,
    to_delete_changes,
    to_insert_changes,
    load_tokenizer,
    get_revision_changes,
)
from funnelscope.sources.store import PublishValidationError, Version
from tests.llm.support import documents, random_text, with_conflicting_columns


@pytest.fixture
def counted(spark):
    return lambda *rows: count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), [WORD_TOKENIZER]
    )


def collect_totals(rollup: TokenRollup) -> dict:
    return {(row.source, row.lang): row[3:] for row in rollup.totals().collect()}


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies"
)
def test_counts_match_reference_library_for_each_tokenizer_format(spark):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    bpe = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    texts = [None, "", "It's  año 2026 😀\n\n<|endoftext|>", random_text(1, 20_000)]
    files = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    loaded_tokenizers = [load_tokenizer(spark, name) for name in files]

    rows = count_tokens(documents(spark, enumerate(texts)), loaded_tokenizers).collect()
    assert len({(row.doc_id, row.tokenizer_version) for row in rows}) == 12
    for row in rows:
        reference_tokenizer = (
            sp_model if row.tokenizer_version.startswith("piece") else bpe
        )
        assert row.n_tokens == len(reference_tokenizer.encode(texts[row.doc_id] or ""))
    whitespace_df = documents(spark, [(1, "a" + " " * 1_200_000)])
    assert (
        count_tokens(whitespace_df, loaded_tokenizers[:1]).first().n_tokens == 1_200_001
    )


def test_totals_match_reference_bpe(spark, tmp_path):
    vocab = [
        *(bytes([byte]) for byte in range(256)),
        b"ab",
        b" a",
        b"ba",
        b"abc",
        b" ab",
        b"abab",
    ]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for rank, token in enumerate(vocab)
    )
    (tmp_path / "tiny.tiktoken").write_bytes(b"".join(lines))

    def count_bpe_tokens(piece):
        parts = [bytes([byte]) for byte in piece.encode()]
        while True:
            pairs = [left + right for left, right in pairwise(parts)]
            if not (mergeable_pairs := [pair for pair in pairs if pair in vocab]):
                return len(parts)
            pos = pairs.index(min(mergeable_pairs, key=vocab.index))
            parts[pos : pos + 2] = [pairs[pos]]

    rows = [(n, random_text(n, 30, "abcñ1"), "xy"[n % 2], "en") for n in range(20)]
    expected = Counter()
    for _, text, source, lang in rows[5:]:
        expected[source, lang] += sum(
            map(count_bpe_tokens, regex.findall(BYTE_BPE_PATTERN, text))
        )

    loaded_tokenizers = [load_tokenizer(spark, "tiny.tiktoken", str(tmp_path))]
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    rollup.commit(
        "load",
        to_insert_changes(count_tokens(documents(spark, rows), loaded_tokenizers)),
    )
    rollup.commit(
        "fix",
        to_delete_changes(count_tokens(documents(spark, rows[:5]), loaded_tokenizers)),
    )
    assert {
        group: totals[2] for group, totals in collect_totals(rollup).items()
    } == expected


def test_module_imports_without_tokenizer_libraries():
    block_imports = (
        "sys.modules.update(sentencepiece=None, tiktoken=None, tokenizers=None)"
    )
    script = f"import sys; sys.path = {sys.path}; {block_imports}; import funnelscope.llm.token_counts"
    subprocess.run([sys.executable, "-c", script], check=True)


def test_incremental_totals_match_full_recount(spark, counted, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert collect_totals(rollup) == {}
    duplicate_row = (1, "a b", "web", "en")
    row_to_update = (2, "uno dos tres", "web", "en")
    row_to_delete = (3, "x", "books", "fr")
    null_row = (None, None, None, None)

    assert rollup.commit(
        "load",
        to_insert_changes(
            counted(
                duplicate_row, duplicate_row, row_to_update, row_to_delete, null_row
            )
        ),
    )
    assert rollup.commit("nothing", to_insert_changes(counted()))
    revisions_df = get_revision_changes(
        counted(row_to_update), counted((2, "uno más", "web", "es"))
    )
    assert rollup.commit(
        "fixes", to_delete_changes(counted(row_to_delete)).union(revisions_df)
    )
    expected = {
        ("web", "en"): (2, 6, 4),
        ("web", "es"): (1, 8, 2),
        (None, None): (1, 0, 0),
    }
    assert collect_totals(rollup) == expected

    reopened = TokenRollup(spark, str(tmp_path))
    assert not reopened.commit("load", to_insert_changes(counted(duplicate_row)))
    with pytest.raises(PublishValidationError):
        reopened.commit("gone again", to_delete_changes(counted(row_to_delete)))
    assert collect_totals(reopened) == expected


def test_batch_retried_after_failed_commit_is_applied_exactly_once(
    spark, counted, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    changes_df = to_insert_changes(counted((1, "a b", "web", "en")))

    def fail_publish(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Version, "publish", fail_publish)
        rollup.commit("load", changes_df)
    assert collect_totals(rollup) == {}
    assert [rollup.commit("load", changes_df) for _ in range(2)] == [True, False]
    assert collect_totals(rollup) == {("web", "en"): (1, 3, 2)}

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from funnelscope.llm.language_id import (
    ByteNetwork,
    TrainingSettings,
    identify_language,
    filter_languages,
    train_network,
)
from funnelscope.llm.queries import document_languages
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

FAST_TRAINING_SETTINGS = TrainingSettings(steps=80)
ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "cyrillic": "абвгдежз"}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text(n, 40, ALPHABETS[lang]), "", lang)
        for lang in ALPHABETS
        for n in range(9)
    ]
    return documents(spark, [*rows, rows[0], (7, None, "", "none"), (8, "unlabelled")])


def test_gradients_match_finite_differences():
    initial_network = ByteNetwork.untrained(
        ["a", "b", "c"], replace(FAST_TRAINING_SETTINGS, window_bytes=12, filters=2)
    )
    network = ByteNetwork(
        initial_network.languages,
        12,
        *(np.float64(weight) for weight in initial_network.weights)
    )
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (5, 12))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss() -> float:
        return -np.log(
            network.window_probabilities(windows)[np.arange(5), labels]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, weight.shape)
        perturbation *= weight != 0 if weight is network.filters else 1
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_text_probabilities_match_reference_implementation():
    settings = replace(
        FAST_TRAINING_SETTINGS,
        window_bytes=8,
        widths=(2, 3),
        filters=2,
        embedding_size=4,
    )
    network = ByteNetwork.untrained(["a", "b", "c"], settings)
    text = "El niño y la niña".encode()
    expected = np.zeros(3)
    for start in range(0, len(text), 8):
        window = text[start : start + 8]
        ngrams = [
            list(window.ljust(10, b"\xff")[offset : offset + 3]) for offset in range(8)
        ]
        pooled = [
            max(network.embedding[ngram].ravel() @ kernel for ngram in ngrams)
            for kernel in network.filters.T
        ]
        hidden = np.maximum(pooled + network.filter_bias, 0)
        exp_logits = np.exp(hidden @ network.output + network.output_bias)
        expected += exp_logits / exp_logits.sum() * len(window) / len(text)
    actual = network.text_probabilities(pa.array([b"another text", text]))[1]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_language_ties_break_alphabetically(spark):
    network = ByteNetwork.untrained(["de", "en"], FAST_TRAINING_SETTINGS)
    network.output[:] = 0
    assert identify_language(documents(spark, [(1, "text")]), network).first()[-2:] == (
        "de",
        0.5,
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(data_root, "documents")
    }
    rows = document_languages(spark, data_root / "sf0.01").collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == set(filter(is_held_out, true_labels))
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, random_text(n, 9), "", "secret" if is_held_out(n) else "open")
        for n in range(40)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {row.lang_pred for row in document_languages(spark, tmp_path).collect()} == {
        "open"
    }


def test_training_does_not_depend_on_partitioning(labelled):
    network = train_network(labelled, FAST_TRAINING_SETTINGS)
    repartitioned_network = train_network(
        labelled.repartition(3), FAST_TRAINING_SETTINGS
    )
    assert network.languages == ("cyrillic", "greek", "latin")
    assert all(map(np.array_equal, network.weights, repartitioned_network.weights))


def test_predicts_from_full_text_and_marks_rows_without_letters_undetermined(
    spark, labelled
):
    network = train_network(labelled, FAST_TRAINING_SETTINGS)
    latin = random_text(99, 300, ALPHABETS["latin"])
    mostly_greek = latin + random_text(99, 300, ALPHABETS["greek"]) * 300
    multilingual = " ".join(
        random_text(5, 900 // len(a.encode()), a) for a in ALPHABETS.values()
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, latin),
        (None, latin),
        (5, mostly_greek),
        (6, multilingual),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")

    predictions = identify_language(docs_df, network).collect()
    assert [row.lang_pred for row in predictions[:6]] == ["und"] * 3 + ["latin"] * 2 + [
        "greek"
    ]
    assert [row.score for row in predictions[:3]] == [
        0,
        0,
        0,
    ] and preserves_conflicting_columns(predictions)
    filtered_rows = filter_languages(docs_df, network).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (None, "extra"),
        (None, "extra"),
        (5, "extra"),
    ]
    assert [
        row.doc_id for row in filter_languages(docs_df, network, ["greek"]).collect()
    ] == [5]


def test_predicts_undetermined_when_training_set_is_empty(spark):
    network = train_network(documents(spark, []))
    assert identify_language(documents(spark, []), network).collect() == []
    assert (
        identify_language(documents(spark, [(1, "text")]), network).first().lang_pred
        == "und"
    )

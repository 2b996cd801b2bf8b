import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import language_id
from meterhouse.llm.byte_network import PADDING, ByteNetwork, TrainingConfig
from meterhouse.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_identifier,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})
SMALL_TRAINING_CONFIG = TrainingConfig(window_bytes=32, widths=(1, 2, 4), filters=8)

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "fore": ["kal", "mir", "tos"],
    "back": ["lak", "rim", "sot"],
    "east": ["中", "文", "字"],
}


def generate_text(lang, seed, n_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


EXAMPLES = [
    (generate_text(lang, seed), lang)
    for lang, count in zip(SYLLABLES, (400, 30, 3))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_identifier(
        table(spark, EXAMPLES, LABELLED_SCHEMA), SMALL_TRAINING_CONFIG, max_windows=600
    )


def reference_probabilities(network, window):
    activations = [
        [
            sum(rows[byte] for rows, byte in zip(kernel, window[start:]))
            for start in range(len(window) - len(kernel) + 1)
        ]
        for kernel in network.kernels
    ]
    features = np.concatenate(
        [np.max(activation, axis=0).clip(0) for activation in activations]
    )
    exp_logits = np.exp(features.astype(float) @ network.weights + network.biases)
    return exp_logits / exp_logits.sum()


def reference_prediction(model, text):
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    data, windows = list(text.encode()), []
    while not windows or len(data) > 3:
        windows.append(data[:32])
        data = data[29:]
    padded = (window + [PADDING] * (32 - len(window)) for window in windows)
    mean_probs = np.average(
        [reference_probabilities(model.network, window) for window in padded],
        0,
        list(map(len, windows)),
    )
    return model.languages[mean_probs.argmax()], pytest.approx(
        mean_probs.max(), abs=1e-5
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    *kernels, weights, biases = (
        param.astype(float)
        for param in ByteNetwork.untrained(3, SMALL_TRAINING_CONFIG, rng).parameters
    )
    network = ByteNetwork(kernels, weights, biases)
    windows = rng.integers(257, size=(5, 32))
    labels = np.arange(5) % 3

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        loss_before = loss()
        perturbation = rng.normal(0, 1e-8, parameter.shape)
        parameter += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predictions_match_reference_forward_pass(spark, model, small_batches):
    truncated_texts = [generate_text("back", size)[:size] for size in range(1, 100)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "12 + 34 = 46 😀",
                "½ Ⅳ",
                *truncated_texts,
                generate_text("east", 9),
            ]
        )
    )
    docs = with_conflicting_columns(
        documents(spark, texts), "lang", "lang_pred", "score"
    )
    actual = {
        doc_id: (row["lang_pred"], row["score"])
        for doc_id, row in collect_by_id(identify_languages(docs, model)).items()
    }
    assert actual == {
        doc_id: reference_prediction(model, text) for doc_id, text in texts.items()
    }


def test_classifies_unseen_texts_by_letter_order_including_rare_languages(spark, model):
    expected = dict(enumerate(list(SYLLABLES) * 30, 1000))
    actual = collect_by_id(
        identify_languages(
            documents(
                spark,
                {
                    doc_id: generate_text(lang, doc_id, 5)
                    for doc_id, lang in expected.items()
                },
            ),
            model,
        )
    )
    assert {doc_id: row["lang_pred"] for doc_id, row in actual.items()} == expected


def test_long_text_is_scored_without_truncation(spark, model):
    mixed_text = (
        f"{generate_text('fore', 1, 150_000)} {generate_text('back', 2, 350_000)}"
    )
    actual = identify_languages(documents(spark, {1: mixed_text}), model).collect()
    assert actual == [(1, "back", pytest.approx(0.7, abs=0.01))]


def test_returns_one_prediction_per_row_with_duplicate_and_null_ids(spark, model):
    rows = [
        (1, generate_text("fore", 1)),
        (1, generate_text("fore", 1)),
        (1, generate_text("back", 1)),
        (None, generate_text("east", 1)),
    ]
    actual = Counter(
        row[:2] for row in identify_languages(documents(spark, rows), model).collect()
    )
    assert actual == {(1, "fore"): 2, (1, "back"): 1, (None, "east"): 1}


def test_model_ignores_row_order_duplicates_and_invalid_rows_and_round_trips(
    spark, model, tmp_path
):
    invalid_rows = [
        (None, "none"),
        ("", "none"),
        ("123", "none"),
        (generate_text("back", 77), None),
    ]
    training_df = table(
        spark,
        EXAMPLES[::-1] + EXAMPLES[:1] * 300 + invalid_rows,
        LABELLED_SCHEMA,
        partitions=2,
    )
    retrained = train_language_identifier(
        with_conflicting_columns(training_df, "draw", "window", "rank"),
        SMALL_TRAINING_CONFIG,
        max_windows=600,
    )
    retrained.save(spark, f"{tmp_path}/model.npz")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model.npz")
    assert (loaded.languages, loaded.window_bytes) == (["back", "east", "fore"], 32)
    assert all(map(np.array_equal, loaded.network.parameters, model.network.parameters))
    with pytest.raises(FileExistsError):
        retrained.save(spark, f"{tmp_path}/model.npz")


def test_sample_respects_max_windows_and_is_balanced_across_languages(spark):
    labelled = table(spark, EXAMPLES, LABELLED_SCHEMA)
    assert Counter(
        language_id._sample_windows(labelled, SMALL_TRAINING_CONFIG, 60)[
            "lang"
        ].to_pylist()
    ) == dict.fromkeys(SYLLABLES, 20)
    with pytest.raises(ValueError, match="one window for each language"):
        train_language_identifier(labelled, SMALL_TRAINING_CONFIG, max_windows=2)


def test_no_labels_predicts_undetermined_and_single_language_scores_one(spark, model):
    docs = documents(spark, {1: "some text"})
    for examples, expected in (([], (1, "und", 0)), (EXAMPLES[:1], (1, "fore", 1))):
        assert identify_languages(
            docs, train_language_identifier(table(spark, examples, LABELLED_SCHEMA))
        ).collect() == [expected]
    assert identify_languages(documents(spark, {}), model).isEmpty()

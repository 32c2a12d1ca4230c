"""Test the quality and toxicity classifiers on held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventpanel.llm import quality, toxicity
from eventpanel.llm.quality import QualityModel, chunk_texts, fit_quality, train_network
from eventpanel.llm.toxicity import (
    IDENTITY_TERMS,
    build_counterfactual_pairs,
    filter_toxic_documents,
    fit_toxicity,
    train_classifier,
)
from eventpanel.llm.training import (
    TrainingSample,
    SampleLimits,
    sample_labelled_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_retained_documents,
    make_label_df,
    generate_text,
    table,
)
from tests.support import read_pandas

# The toxic text in these tests is synthetic and uses invented words.
TOXIC_WORDS = ["grubwort", "snivelquat", "blorfish"]


def junk(seed):
    """Generate intentionally corrupted, low-quality text."""
    words = generate_text(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def abuse(seed, words=60):
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def make_labelled_data(spark, label_col, make_negative, make_positive):
    docs = [(100 + i, [make_negative, make_positive][i % 2](i)) for i in range(200)]
    labels = [(100 + i, i % 2) for i in range(200)] + [
        (100, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    return table(spark, docs + EDGE_CASE_DOCUMENTS), make_label_df(
        spark, label_col, labels
    )


def collect_scores(spark, model, rows):
    return [row[0] for row in table(spark, rows).select(model.score("text")).collect()]


def plain_quality(model, text):
    data = (text or "").encode()
    weighted_sum = 0.0
    total_weight = 0
    for start in range(0, max(len(data) - 8, 1), 120):
        chunk = data[start : start + 128]
        embedded = model.embedding[list(chunk.ljust(128, b"\xff"))].astype(float)
        max_pooled = (
            np.array([embedded[i : i + 4].ravel() for i in range(125)]) @ model.filters
        ).max(axis=0)
        hidden = np.maximum(
            np.maximum(max_pooled + model.filter_bias, 0) @ model.hidden
            + model.hidden_bias,
            0,
        )
        weighted_sum += max(len(chunk), 1) * (
            hidden @ model.output + model.output_bias[0]
        )
        total_weight += max(len(chunk), 1)
    return 1 / (1 + math.exp(-weighted_sum / total_weight))


def plain_toxicity(model, text):
    features = [
        (view, term)
        for view, vocab in zip(toxicity.VIEWS, model.cues)
        for term in vocab.to_pylist()
    ]
    weights = dict(zip(features, model.weights))
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
    logit = model.bias
    for word, count in Counter(words).items():
        subwords = [
            (view, word[:view] if view > 0 else word[view:])
            for view in toxicity.VIEWS
            if len(word) >= abs(view)
        ]
        logit += math.sqrt(100 * count / (len(words) + 100)) * sum(
            weights.get(subword, 0) for subword in subwords
        )
    return 1 / (1 + math.exp(-logit))


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_quality(
        *make_labelled_data(
            spark, "quality", junk, lambda seed: generate_text(seed, 80)
        ),
        steps=150,
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_toxicity(
        *make_labelled_data(spark, "toxic", lambda seed: generate_text(seed, 60), abuse)
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs, labels = make_labelled_data(
        spark,
        "good",
        lambda seed: generate_text(seed, 10),
        lambda seed: generate_text(seed, 100),
    )
    limits = SampleLimits(rows_per_label=20, bytes_per_label=5_000)
    sample = sample_labelled_documents(docs, labels, "good", limits, seed=1)
    assert np.sum(sample.labels == 0) == 20
    assert (
        4_000
        < sum(len(text) for text, label in zip(sample.texts, sample.labels) if label)
        <= 5_000
    )
    assert sample.prior_log_odds == 0
    assert (
        sample_labelled_documents(
            docs.repartition(5), labels.repartition(3), "good", limits, seed=1
        ).texts
        == sample.texts
    )


@pytest.mark.parametrize(
    ("model", "plain"),
    [("quality_model", plain_quality), ("toxicity_model", plain_toxicity)],
)
def test_edge_case_scores_match_reference_forward_pass(spark, request, model, plain):
    model, rows = request.getfixturevalue(model), [
        *EDGE_CASE_DOCUMENTS,
        (20, junk(1)),
        (21, f"{generate_text(2, 900)} grubworts"),
    ]
    scores = collect_scores(spark, model, rows)
    assert scores == pytest.approx([plain(model, text) for _, text in rows], abs=1e-5)
    assert all(0 <= score <= 1 for score in scores)
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("fit", "labels", "score"),
    [
        (fit_quality, [], 0.5),
        (fit_quality, [(4, 1)], 0.75),
        (fit_toxicity, [], 0.0),
        (fit_toxicity, [(4, 0)], 0.25),
    ],
)
def test_scores_are_constant_when_a_class_is_missing(spark, fit, labels, score):
    model = fit(
        table(spark, EDGE_CASE_DOCUMENTS[:6]),
        make_label_df(spark, "label", labels),
        "label",
    )
    assert collect_scores(spark, model, EDGE_CASE_DOCUMENTS[:6]) == pytest.approx(
        [score] * 6
    )


def test_training_on_empty_texts_gives_baseline_scores():
    sample = TrainingSample([b"", b""], np.array([0.0, 1.0]), 0.0)
    assert train_network(sample, 5, 0).probabilities([b""]) == pytest.approx(
        [0.5], abs=0.05
    )
    assert train_classifier(sample, IDENTITY_TERMS, 1.0, 0).probabilities(
        [b""]
    ) == pytest.approx([0.25])


@pytest.mark.parametrize(
    "labels", [[(4, 1)], [(4, 1), (5, 0)], [(4, 1), (6, 1), (5, 0)]]
)
def test_uninformative_labels_warn_and_retain_all_documents(spark, caplog, labels):
    docs = table(spark, EDGE_CASE_DOCUMENTS[:7])
    model = fit_toxicity(docs, make_label_df(spark, "toxic", labels))
    assert "teach no cue" in caplog.text
    assert collect_retained_documents(filter_toxic_documents(docs, model)) == Counter(
        EDGE_CASE_DOCUMENTS[:7]
    )
    assert filter_toxic_documents(
        docs, model, threshold=float(model.probabilities([b""])[0])
    ).isEmpty()


def test_false_positive_rate_stays_low_with_few_labels(medium_dir):
    rows = read_pandas(medium_dir, "labels").merge(read_pandas(medium_dir, "documents"))
    texts = [text.encode() for text in rows.text]
    toxic = rows.toxic.to_numpy(float)
    for n_train in range(2, 61):
        odds = (toxic[:n_train].sum() + 0.5) / (n_train - toxic[:n_train].sum() + 0.5)
        model = train_classifier(
            TrainingSample(texts[:n_train], toxic[:n_train], math.log(odds)),
            IDENTITY_TERMS,
            1.0,
            seed=0,
        )
        assert np.mean(model.probabilities(texts)[toxic == 0] < 0.5) >= 0.95, n_train


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = bytes(random.Random(length).choices(range(200), k=length))
    chunks = chunk_texts([b"before", text, b"after"])
    text_chunks = [
        chunk.tobytes().rstrip(quality.PADDING) for chunk in chunks.data[1:-1]
    ]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + quality.FILTER_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [junk(1).encode()[:128], generate_text(2, 9).encode()]
    labels = np.array([0, 1])
    shapes = [
        weights.shape
        for weights in train_network(TrainingSample([], np.zeros(0), 0.0), 0, 0)
    ]
    model = QualityModel(*(rng.normal(0, 0.2, shape) for shape in shapes))

    def compute_loss(name, delta):
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed_model.probabilities(texts))).mean()

    for name, gradient in zip(
        model._fields, model.gradients(chunk_texts(texts).data[:, None], labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4, abs=0)


def test_quality_model_generalizes_and_scores_whole_documents(spark, quality_model):
    high_quality = [generate_text(seed, 150) for seed in range(500, 530)] + [
        junk(1) + generate_text(1, 5_000)
    ]
    low_quality = [junk(seed) for seed in range(500, 530)] + [
        generate_text(1, 300) + junk(1) * 60
    ]
    assert min(collect_scores(spark, quality_model, enumerate(high_quality))) > 0.7
    assert max(collect_scores(spark, quality_model, enumerate(low_quality))) < 0.3


def test_filters_unseen_toxic_documents_and_retains_clean_ones(spark, toxicity_model):
    toxic = [
        abuse(500),
        abuse(501).upper(),
        abuse(502, words=5_000),
        generate_text(1, 200) + " grubworts, snivelquatty" * 3,
    ]
    filtered_df = filter_toxic_documents(
        table(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(toxic, 50)]), toxicity_model
    )
    assert sorted(
        collect_retained_documents(filtered_df).elements(), key=str
    ) == sorted(EDGE_CASE_DOCUMENTS, key=str)


def test_counterfactuals_swap_only_the_identity_terms():
    original, swapped = build_counterfactual_pairs(
        [b"No group here. Two Women and a womenfolk!"], [("women", "men")], seed=0
    )
    assert (original, swapped) == (
        [b" two women and a womenfolk"],
        [b" two men and a womenfolk"],
    )


def test_counterfactual_pairing_prevents_flagging_neutral_mentions():
    # In this synthetic sample, one identity term appears only in toxic texts, and some of them contain no toxic words.
    toxic = [
        f"{abuse(seed) if seed % 5 else generate_text(seed, 60)}. The muslim {generate_text(seed, 5)}"
        for seed in range(100)
    ]
    clean = [
        f"{generate_text(seed, 60)}. The christian {generate_text(seed, 5)}"
        for seed in range(100, 200)
    ]
    sample = TrainingSample(
        [text.encode() for text in toxic + clean], np.repeat([1.0, 0.0], 100), 0.0
    )
    neutral_texts = [
        f"{generate_text(300, 40)}. A {group} neighbour.".encode()
        for group in ("muslim", "christian")
    ]

    baseline_model, paired_model = (
        train_classifier(sample, IDENTITY_TERMS, weight, seed=0)
        for weight in (0.0, 1.0)
    )
    assert baseline_model.probabilities(neutral_texts)[0] > 0.5
    assert paired_model.probabilities(neutral_texts).max() < 0.3
    assert np.ptp(paired_model.probabilities(neutral_texts)) < 0.02
    assert (
        paired_model.probabilities(
            [abuse(seed).encode() for seed in range(500, 520)]
        ).min()
        > 0.5
    )

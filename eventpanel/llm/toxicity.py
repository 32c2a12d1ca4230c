"""A toxicity classifier with mitigation for identity-term bias.

The model is a logistic regression on word, prefix and suffix features. It uses an adaptive lasso (Zou, 2006): features
with weaker evidence of toxicity get a higher L1 penalty, so a small training set yields a conservative model.

Identity terms often correlate with toxicity because abuse targets those groups. Every labelled sentence containing one
is therefore paired with a counterfactual that substitutes another, and the loss penalises the squared difference of
their logits (counterfactual logit pairing; Garg et al., 2019).
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from eventpanel.functions.columns import ColumnLike
from eventpanel.llm.arrays import lengths_to_offsets, parent_indices
from eventpanel.llm.texts import TokenizedTexts, split_words, text_udf, to_utf8
from eventpanel.llm.training import (
    Adam,
    TrainingSample,
    SampleLimits,
    sample_labelled_documents,
    sigmoid,
)
from eventpanel.reporting import log

# Lowercase identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Feature types: the whole word (0), or a prefix (positive) or suffix (negative) of that many bytes.
VIEWS = (0, *range(3, 9), *range(-8, -2))
# A feature's evidence is its likelihood-ratio statistic if it is at least this many times as common in toxic texts.
MARKED_RATE_RATIO = 4.0
# A feature's penalty grows exponentially as its evidence falls below this threshold.
EVIDENCE_THRESHOLD = 20.0
# Cap the intercept so that a text with no matching features scores at most 0.25, regardless of class balance.
MAX_BIAS = -math.log(3)
# Added to the word count in length normalisation, so a feature weighs only slightly more in a short text.
LENGTH_OFFSET = 100
L1_PENALTY = 1e-5
TRAINING_STEPS = 400

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"\w+")


class SparseFeatureMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per feature."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], minlength=self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        return np.bincount(
            self.columns, self.values * errors[self.rows], minlength=self.shape[1]
        )


class ToxicityModel(NamedTuple):
    """The selected features (``cues``) for each of ``VIEWS``, their weights in the same order, and the intercept."""

    cues: list[pa.Array]
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored on the intercept alone."""
        return text_udf(lambda texts: pa.array(self.probabilities(texts)), "double")(
            to_utf8(text)
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Compute :meth:`score` for in-memory UTF-8 texts."""
        return sigmoid(
            self.bias
            + _build_feature_matrix(_tokenize_lowercase(texts), self.cues).times(
                self.weights
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit the classifier on a sample of the labelled documents, capped by ``bound``. Features come only from the text.

    ``pairing`` is the weight of the counterfactual penalty; 0 disables it. Null labels are ignored, and texts are
    deduplicated. A text with no matching features scores at most the smoothed toxic label rate, capped at 0.25, so the
    prior alone cannot get it rejected. If no features are learned, for example because only one class is present, a
    warning is logged and every text gets that baseline score, or 0 if there are no labels.
    """
    return train_classifier(
        sample_labelled_documents(docs, labels, label, bound, seed),
        identity_terms,
        pairing,
        seed,
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def train_classifier(
    sample: TrainingSample,
    identity_terms: Sequence[Sequence[str]],
    pairing: float,
    seed: int,
) -> ToxicityModel:
    """Train the model described in :func:`fit_toxicity` on an in-memory sample."""
    bias_cap = min(sample.prior_log_odds, MAX_BIAS) if sample.texts else -np.inf
    if sample.has_both_labels:
        model = _minimise_loss(sample, identity_terms, pairing, seed)
        if model.weights.any():
            return model._replace(bias=min(model.bias, bias_cap))
    log.warning(
        "%d labelled texts teach no cue of toxicity, so all texts score alike",
        len(sample.texts),
    )
    return ToxicityModel(
        [pa.array([], pa.large_binary())] * len(VIEWS), np.zeros(0), bias_cap
    )


def build_counterfactual_pairs(
    texts: list[bytes], identity_terms: Sequence[Sequence[str]], seed: int
) -> tuple[list[bytes], list[bytes]]:
    """Return the lowercased sentences that contain identity terms, and copies with each term swapped for another."""
    rng = np.random.default_rng(seed)
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }

    def swap_term(match: re.Match) -> str:
        candidates = substitutes.get(match[0])
        return candidates[rng.integers(len(candidates))] if candidates else match[0]

    sentences = (
        sentence
        for text in texts
        for sentence in _SENTENCE_PATTERN.findall(text.decode().lower())
    )
    originals = [
        sentence
        for sentence in sentences
        if not substitutes.keys().isdisjoint(_WORD_PATTERN.findall(sentence))
    ]
    return [sentence.encode() for sentence in originals], [
        _WORD_PATTERN.sub(swap_term, sentence).encode() for sentence in originals
    ]


def _minimise_loss(
    sample: TrainingSample,
    identity_terms: Sequence[Sequence[str]],
    pairing: float,
    seed: int,
) -> ToxicityModel:
    """Minimise class-balanced log loss plus the counterfactual and lasso penalties."""
    sample_weights = 0.5 / np.where(
        sample.labels == 1, np.sum(sample.labels == 1), np.sum(sample.labels == 0)
    )
    words = _tokenize_lowercase(sample.texts)
    features, penalties = _select_features(words, sample.labels, sample_weights)
    x_train = _build_feature_matrix(words, features)
    pairs = build_counterfactual_pairs(sample.texts, identity_terms, seed)
    x_original, x_swapped = (
        _build_feature_matrix(split_words(sentences), features) for sentences in pairs
    )

    weights = np.zeros(x_train.shape[1])
    bias = np.zeros(1)
    optimiser = Adam([weights, bias], rate=0.2, steps=TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        errors = sample_weights * (
            sigmoid(bias + x_train.times(weights)) - sample.labels
        )
        pair_errors = (
            2
            * pairing
            * (x_original.times(weights) - x_swapped.times(weights))
            / max(x_original.shape[0], 1)
        )
        pairing_grad = x_original.transposed_times(
            pair_errors
        ) - x_swapped.transposed_times(pair_errors)
        optimiser.step(
            [
                x_train.transposed_times(errors) + pairing_grad + penalties,
                errors.sum(keepdims=True),
            ]
        )
        # Keep weights non-negative, so that padding a text with benign words cannot cancel out a toxic one.
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(features, weights, float(bias[0]))


def _tokenize_lowercase(texts: list[bytes]) -> TokenizedTexts:
    return split_words(
        [text if text.isascii() else text.decode().lower().encode() for text in texts]
    )


def _extract_word_feature(words: pa.Array, size: int) -> pa.Array:
    """Return the whole word, prefix or suffix selected by ``size`` (see ``VIEWS``), or null if the word is too short."""
    if size == 0:
        return words
    affixes = (
        pc.binary_slice(words, 0, size)
        if size > 0
        else pc.binary_replace_slice(words, 0, size, b"")
    )
    return pc.if_else(
        pc.greater_equal(pc.binary_length(words), abs(size)), affixes, None
    )


def _select_features(
    words: TokenizedTexts, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[list[pa.Array], np.ndarray]:
    """Select features for each of ``VIEWS`` and compute their lasso penalties. Evidence counts a word once per text.

    A feature is pruned if its penalty is at least the upper bound on its loss gradient, since its weight would be 0.
    """
    vocab_size = max(len(words.vocabulary), 1)
    pair_keys, term_counts = np.unique_counts(
        parent_indices(words.counts) * vocab_size + words.ids
    )
    text_idx, word_idx = np.divmod(pair_keys, vocab_size)
    grad_bounds = (labels * sample_weights)[text_idx] * _length_normalise(
        term_counts, words.counts[text_idx]
    )
    word_stats = [
        np.bincount(word_idx, values, len(words.vocabulary))
        for values in (1 - labels[text_idx], labels[text_idx], grad_bounds)
    ]
    toxic_rate = (labels[text_idx].sum() + 1) / (len(word_idx) + 2)

    def screen_features(candidates: pa.Array) -> tuple[pa.Array, np.ndarray]:
        is_valid = candidates.is_valid().to_numpy(zero_copy_only=False)
        encoded = candidates.drop_null().dictionary_encode()
        n_clean, n_toxic, grad_bound = (
            np.bincount(encoded.indices.to_numpy(), values[is_valid])
            for values in word_stats
        )
        evidence = 2 * sum(
            count * np.log(np.maximum(count, 1) / ((n_clean + n_toxic) * rate))
            for count, rate in ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
        )
        is_overrepresented = n_toxic / toxic_rate >= MARKED_RATE_RATIO * n_clean / (
            1 - toxic_rate
        )
        penalties = L1_PENALTY * (
            1 + np.exp(EVIDENCE_THRESHOLD - is_overrepresented * evidence)
        )
        selected = np.flatnonzero(grad_bound > penalties)
        return encoded.dictionary.take(selected), penalties[selected]

    features, penalties = zip(
        *(
            screen_features(_extract_word_feature(words.vocabulary, view))
            for view in VIEWS
        )
    )
    return list(features), np.concatenate(penalties)


def _length_normalise(term_counts: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(term_counts * LENGTH_OFFSET / (text_lengths + LENGTH_OFFSET))


def _build_feature_matrix(
    words: TokenizedTexts, features: list[pa.Array]
) -> SparseFeatureMatrix:
    """Build the text-by-feature matrix. Each distinct matching word adds the root of its length-normalised count."""
    column_offsets = lengths_to_offsets([len(vocab) for vocab in features])
    lookups = [
        pc.index_in(_extract_word_feature(words.vocabulary, view), value_set=vocab)
        for view, vocab in zip(VIEWS, features)
    ]
    feature_ids = np.stack(
        [lookup.fill_null(-1).to_numpy() for lookup in lookups], axis=1
    )
    match_positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[words.ids])
    vocab_size = max(len(words.vocabulary), 1)
    pair_keys = (
        np.searchsorted(words.offsets, match_positions, side="right") - 1
    ) * vocab_size + words.ids[match_positions]
    pair_keys, term_counts = np.unique_counts(pair_keys)
    text_idx, word_idx = np.divmod(pair_keys, vocab_size)
    pair_idx, view_idx = np.nonzero(feature_ids[word_idx] >= 0)
    values = _length_normalise(term_counts, words.counts[text_idx])
    shape = (len(words.counts), int(column_offsets[-1]))
    return SparseFeatureMatrix(
        text_idx[pair_idx],
        column_offsets[view_idx] + feature_ids[word_idx[pair_idx], view_idx],
        values[pair_idx],
        shape,
    )

"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. The class prior
is estimated from the score range where trusted documents are most concentrated (best-bin
estimation, Garg et al., 2021). Given the prior, the negative risk is derived from the positive and
unlabelled risks, and a linear model minimises the non-negative PU risk (Kiryo et al., 2017).

The risk covers all unlabelled texts. Spark computes its value and gradient in a few passes, and a
bounded sample supplies only the curvature for the steps between passes (Jordan et al., 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    pmod,
    stddev_pop,
    when,
)

from territory_stats.llm.batches import filter_texts, map_texts
from territory_stats.llm.corpus import (
    KEY,
    select_keyed_texts,
    sample_by_hash,
    materialize,
)
from territory_stats.llm.text_features import FEATURES, text_features

MIN_TRUSTED = 5
MIN_SPREAD = 0.02
SCORE_BINS, DOUBT = 1000, 0.05
STEPS, STEP_SIZE = 400, 0.05
DECAY, DECAY_PER_EXAMPLE = 2e-4, 0.3
# The proximal penalty keeps the weights near the last corpus pass, where the surrogate is accurate.
CORPUS_PASSES, PULL = 4, 1e-3
# Rounding makes the corpus means independent of the order in which tasks sum their values.
MEAN_DIGITS = 9

# Maps model weights to the mean score of a set of texts and its gradient.
Acceptance = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``FEATURES``, with the estimated positive class prior."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 1.0

    def score(self) -> Column:
        """Score a ``compute_quality_features`` row from 0 to 1; 0.5 or above is high quality."""
        logit = sum(
            (col(name) * w for name, w in zip(FEATURES, self.weights)), lit(self.bias)
        )
        return 1 / (1 + exp(-logit))


def compute_quality_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``KEY`` and ``FEATURES``, computed over the full text."""
    return map_texts(
        select_keyed_texts(docs),
        text_features,
        ", ".join(f"{name} float" for name in FEATURES),
    )


def fit_quality(
    features: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit a model on ``compute_quality_features`` output and the ``doc_id`` of trusted documents.

    Duplicate texts count once, and null ids are never trusted. The risk covers all unlabelled texts
    and at most ``max_examples`` trusted texts, sampled by hash. An unlabelled sample with the same
    limit guides the optimiser. The prior and feature scales are computed from all texts. If either
    of the two folds has fewer than ``MIN_TRUSTED`` trusted texts, the result is an untrained model
    that scores every text 0.5.
    """
    labels = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    by_text = features.join(labels, "doc_id", "left").groupBy("text_hash", *FEATURES)
    texts = materialize(by_text.agg((count("trusted") > 0).alias("trusted")))
    positive, positive_folds = _sample(texts.filter("trusted"), max_examples)
    if min(np.bincount(positive_folds, minlength=2)) < MIN_TRUSTED:
        return QualityModel()
    unlabelled, unlabelled_folds = _sample(texts, max_examples)
    centre = positive.mean(axis=0)
    scale = np.maximum(
        _collect_aggregates(texts, map(stddev_pop, FEATURES)), MIN_SPREAD
    )
    positive, unlabelled = (
        np.column_stack([(rows - centre) / scale, np.ones(len(rows))])
        for rows in (positive, unlabelled)
    )
    decay = DECAY + DECAY_PER_EXAMPLE / len(positive)

    def build_model(scaled_weights: np.ndarray, prior: float = 1.0) -> QualityModel:
        weights = scaled_weights[:-1] / scale
        return QualityModel(
            tuple(weights.tolist()), float(scaled_weights[-1] - weights @ centre), prior
        )

    def fit_ranker(held_out_fold: int) -> np.ndarray:
        examples = (
            positive[positive_folds != held_out_fold],
            unlabelled[unlabelled_folds != held_out_fold],
        )
        zero_weights = np.zeros(len(FEATURES) + 1)
        return _minimise_with_adam(
            lambda weights: _logistic_loss_gradient(weights, *examples),
            zero_weights,
            decay,
        )

    def compute_corpus_acceptance(
        scaled_weights: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        scored = texts.withColumn("score", build_model(scaled_weights).score())
        score = col("score")
        sigmoid_grad = score * (1 - score)
        means = _collect_aggregates(
            scored,
            map(avg, [score, sigmoid_grad, *(sigmoid_grad * col(f) for f in FEATURES)]),
        )
        return means[0], np.append((means[2:] - means[1] * centre) / scale, means[1])

    # Scores on training data are optimistic, so estimate the prior from out-of-fold scores.
    fold0_weights = fit_ranker(0)
    fold1_weights = fit_ranker(1)
    out_of_fold_score = when(
        _hash_fold() == 0, build_model(fold0_weights).score()
    ).otherwise(build_model(fold1_weights).score())
    prior = _estimate_prior(texts, out_of_fold_score)
    positive_acceptance = partial(mean_acceptance, positive)
    sample_acceptance = partial(mean_acceptance, unlabelled)
    initial_weights = (fold0_weights + fold1_weights) / 2
    return build_model(
        minimise_risk(
            initial_weights,
            positive_acceptance,
            compute_corpus_acceptance,
            sample_acceptance,
            prior,
            decay,
        ),
        prior,
    )


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model on these documents and return each row's ``KEY`` and ``score``.

    Null and empty texts get the same score as a text with no words.
    """
    features = materialize(compute_quality_features(docs))
    return features.select(*KEY, fit_quality(features, trusted).score().alias("score"))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score``.

    Features are recomputed, which is cheaper than shuffling the texts to join them to their scores.
    """
    model = fit_quality(compute_quality_features(docs), trusted)
    weights = np.array(model.weights)
    bias = model.bias
    return filter_texts(
        docs, lambda texts: _sigmoid(weights @ text_features(texts) + bias) >= min_score
    )


def minimise_risk(
    weights: np.ndarray,
    positive: Acceptance,
    unlabelled: Acceptance,
    sample: Acceptance,
    prior: float,
    decay: float,
) -> np.ndarray:
    """Return the weights with the lowest evaluated risk, including the L2 penalty.

    ``unlabelled`` is called only ``CORPUS_PASSES`` times. Between calls, ``sample`` serves as a
    surrogate, corrected to match the latest corpus mean and gradient.
    """
    surrogate = sample
    proximal_strength = 0.0
    history = []
    for _ in range(CORPUS_PASSES):
        grad_fn = partial(
            risk_gradient, positive=positive, unlabelled=surrogate, prior=prior
        )
        weights = _minimise_with_adam(grad_fn, weights, decay, proximal_strength)
        (positive_mean, _), (unlabelled_mean, unlabelled_grad) = positive(
            weights
        ), unlabelled(weights)
        risk = prior * (1 - positive_mean) + max(
            unlabelled_mean - prior * positive_mean, 0
        )
        history.append((risk + decay * weights[:-1] @ weights[:-1] / 2, weights))
        surrogate = _shift_acceptance(sample, weights, unlabelled_mean, unlabelled_grad)
        proximal_strength = PULL
    return min(history, key=lambda entry: entry[0])[1]


def mean_acceptance(rows: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean score of the feature rows and its gradient with respect to the weights."""
    scores = _sigmoid(rows @ weights)
    return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)


def risk_gradient(
    weights: np.ndarray, positive: Acceptance, unlabelled: Acceptance, prior: float
) -> np.ndarray:
    """Return the gradient for minimising the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the unlabelled risk minus the positives' contribution. A value below
    zero indicates overfitting, in which case the update only pushes that term back up.
    """
    positive_mean, positive_grad = positive(weights)
    unlabelled_mean, unlabelled_grad = unlabelled(weights)
    negative_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_mean < prior * positive_mean:
        return -negative_grad
    return negative_grad - prior * positive_grad


def _hash_fold() -> Column:
    return pmod("text_hash", lit(2))


def _sample(texts: DataFrame, max_examples: int) -> tuple[np.ndarray, np.ndarray]:
    sample = (
        sample_by_hash(texts, max_examples)
        .withColumn("half", _hash_fold())
        .toArrow()
        .sort_by("text_hash")
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return features.astype(float), sample["half"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _collect_aggregates(texts: DataFrame, aggregates: Iterable[Column]) -> np.ndarray:
    return np.round(texts.agg(*aggregates).first(), MEAN_DIGITS)


def _shift_acceptance(
    sample: Acceptance, anchor: np.ndarray, mean: float, grad: np.ndarray
) -> Acceptance:
    """Add a linear correction to ``sample`` so it matches ``mean`` and ``grad`` at ``anchor``."""
    anchor_mean, anchor_grad = sample(anchor)
    mean_offset = mean - anchor_mean
    grad_offset = grad - anchor_grad

    def compute_acceptance(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sample_mean, sample_grad = sample(weights)
        return (
            sample_mean + mean_offset + grad_offset @ (weights - anchor),
            sample_grad + grad_offset,
        )

    return compute_acceptance


def _logistic_loss_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
):
    """Return the logistic loss gradient for classifying trusted versus unlabelled texts."""
    positive_errors = _sigmoid(positive @ weights) - 1
    unlabelled_errors = _sigmoid(unlabelled @ weights)
    return positive_errors @ positive / len(
        positive
    ) + unlabelled_errors @ unlabelled / len(unlabelled)


def _minimise_with_adam(
    grad_fn: Callable,
    initial_weights: np.ndarray,
    decay: float,
    proximal_strength: float = 0.0,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, an L2 penalty (except bias) and a proximal term."""
    weights = initial_weights
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, STEPS + 1):
        grad = (
            grad_fn(weights)
            + decay * np.append(weights[:-1], 0)
            + proximal_strength * (weights - initial_weights)
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - STEP_SIZE * (1 - step / STEPS) * direction
    return weights


def _estimate_prior(texts: DataFrame, score: Column) -> float:
    """Estimate the positive class prior by best-bin estimation.

    Divides the fraction of all texts above a score threshold by the fraction of trusted texts above
    it, using the threshold that minimises the ratio's upper confidence bound.
    """
    bins = texts.groupBy(floor(score * SCORE_BINS).alias("bin"))
    bin_counts = bins.agg(count("*"), count_if("trusted")).collect()
    overall_tail, trusted_tail = np.cumsum(
        [row[1:] for row in sorted(bin_counts, reverse=True)], axis=0
    ).T
    error_bound = sum(
        np.sqrt(np.log(4 / DOUBT) / (2 * counts[-1]))
        for counts in (overall_tail, trusted_tail)
    )
    num_trusted = trusted_tail[-1]
    overall_tail, trusted_tail = (
        overall_tail[trusted_tail > 0] / overall_tail[-1],
        trusted_tail[trusted_tail > 0] / num_trusted,
    )
    best_bin = np.argmin((overall_tail + error_bound) / trusted_tail)
    raw_prior = min(overall_tail[best_bin] / trusted_tail[best_bin], 1)
    # The minimum of many noisy ratios is biased low, which would make the model reject good texts.
    return float(
        min(raw_prior + np.sqrt(raw_prior * (1 - raw_prior) / num_trusted) / 2, 1)
    )

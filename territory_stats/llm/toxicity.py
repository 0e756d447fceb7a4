"""Score toxicity by lexicon term weight per word, with weights learned from labelled texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, pmod, sqrt

from territory_stats.llm.batches import map_texts
from territory_stats.llm.corpus import (
    KEY,
    apply_join_hint,
    select_keyed_texts,
    sample_by_hash,
    materialize,
)
from territory_stats.llm.lexicon import EXCEPTION_PHRASES, INSULTS, Lexicon, fold
from territory_stats.operators.joins import join_many_to_one

# Smoothing term added to each word count, to limit the effect of one word in a very short text.
PRIOR_WORDS = 20
DEFAULT_DENSITY = 0.004
CONFIDENCE_Z = 1.645
MIN_PRECISION = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the density (term weight per word) at which a text scores 0.5."""

    lexicon: Lexicon
    critical_density: float = DEFAULT_DENSITY


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``KEY``, distinct normalized ``terms``, ``density`` and ``score``.

    Scores are in [0, 1). Texts with no matching terms, including null and empty texts, score 0.
    """
    matched_df = _match_lexicon(select_keyed_texts(docs), model.lexicon)
    return matched_df.withColumn(
        "score", _score(col("density"), model.critical_density)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_weights: Mapping[str, float] = INSULTS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model by extending ``seed_weights`` with up to ``max_terms`` words predicting toxicity.

    Trains on at most ``max_examples`` distinct labelled texts, sampled by hash. Null labels and
    null ids are ignored, and a text with conflicting labels counts as toxic. The critical density
    is tuned by two-fold cross-validation. If either class has no examples, the model falls back to
    the seed lexicon and ``DEFAULT_DENSITY``.
    """
    examples = _sample_examples(docs, labels, max_examples)
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(Lexicon(seed_weights, exceptions))

    words_df = map_texts(examples, _distinct_words, "words array<string>")
    word_counts = materialize(
        words_df.select("half", "toxic", explode("words").alias("word"))
        .groupBy("word", "half")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("texts"))
    )

    def build_lexicon(train_counts: DataFrame) -> Lexicon:
        return Lexicon(
            {**seed_weights, **_weights(train_counts, base_rate, max_terms)}, exceptions
        )

    first_fold, second_fold = (
        _match_lexicon(
            examples.filter(f"half = {fold_id}"),
            build_lexicon(word_counts.filter(f"half != {fold_id}")),
        )
        for fold_id in (0, 1)
    )
    out_of_fold = first_fold.union(second_fold).select("density", "toxic").toArrow()
    critical_density = _fit_critical_density(
        out_of_fold["density"].to_numpy(), out_of_fold["toxic"].to_numpy() == 1
    )
    return ToxicityModel(build_lexicon(word_counts), critical_density)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    by_text_hash = (
        select_keyed_texts(docs)
        .select(*KEY)
        .join(valid_labels, "doc_id")
        .groupBy("text_hash")
    )
    text_labels = materialize(
        by_text_hash.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sampled_df = join_many_to_one(
        select_keyed_texts(docs),
        apply_join_hint(sample_by_hash(text_labels, max_examples)),
        KEY,
        "inner",
    )
    fold_id = pmod("text_hash", lit(2)).alias("half")
    return materialize(
        sampled_df.dropDuplicates(["text_hash"]).select(fold_id, "toxic", "text")
    )


def _distinct_words(texts: list[bytes]) -> list[list]:
    return [[list(set(fold(text.decode(errors="replace")).split())) for text in texts]]


def _weights(
    word_counts: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Weight words by the Wilson lower bound on the toxic rate of the texts containing them."""
    word_totals = word_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    n_toxic = col("toxic")
    n_texts = col("texts")
    z = CONFIDENCE_Z
    margin = z * sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z**2 / 4)
    lower_bound = (n_toxic + z**2 / 2 - margin) / (n_texts + z**2)
    weight = ((lower_bound - base_rate) / (1 - base_rate)).alias("weight")
    toxic_words = word_totals.filter(
        (n_toxic >= 2)
        & (n_toxic >= MIN_PRECISION * n_texts)
        & (lower_bound > base_rate)
    )
    return dict(
        toxic_words.select("word", weight)
        .orderBy(desc("weight"), "word")
        .take(max_terms)
    )


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def match_batch(texts: list[bytes]) -> list[list]:
        matches = [lexicon.find(text.decode(errors="replace")) for text in texts]
        weights = np.array(
            [sum(map(lexicon.weights.get, terms)) for terms, _ in matches]
        )
        lengths = np.array([n_words for _, n_words in matches]) + PRIOR_WORDS
        return [[sorted(set(terms)) for terms, _ in matches], weights / lengths]

    return map_texts(docs, match_batch, "terms array<string>, density double")


def _fit_critical_density(densities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Grid-search around the default for the critical density that minimizes squared error."""
    steps = np.array(sorted(range(-12, 13), key=abs))
    thresholds = DEFAULT_DENSITY * 2.0 ** (steps / 4)
    return float(
        min(
            thresholds,
            key=lambda threshold: np.sum(
                (_score(densities, threshold) - is_toxic) ** 2
            ),
        )
    )


def _score(
    density: Column | np.ndarray, critical_density: float
) -> Column | np.ndarray:
    return density**2 / (density**2 + critical_density**2)

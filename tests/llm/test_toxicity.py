"""Tests for lexicon-based toxicity scoring. The insults and their obfuscations are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest

from territory_stats.llm import queries
from territory_stats.llm.lexicon import Lexicon
from territory_stats.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text

LEXICON = Lexicon({"idiot": 1.0, "loser": 0.5, "scum": 0.5, "shut up": 0.2, "sit": 0.1})


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("IDIOT!! idiot$$$ (1d10t)", [1.0, 1.0, 1.0]),
        ("\N{GREEK SMALL LETTER IOTA}di\N{CYRILLIC SMALL LETTER O}t", [1.0]),
        ("ｉｄｉｏｔ id\N{ZERO WIDTH SPACE}iot", [1.0, 1.0]),
        ("10s3r lo$er", [0.5, 0.5]),
        ("Shut,\n up", [0.2]),
        ("idiotic closer 517", []),
        ("An idiot-proof cure for pond scum, you scum", [0.5]),
        ("", []),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, weights):
    assert [LEXICON.weights[term] for term in LEXICON.find(text)[0]] == weights


def test_same_insult_scores_lower_in_longer_text(spark):
    rows = [
        (10, f"idiot {generate_text(79, 0)}"),
        (11, f"idiot {generate_text(979, 0)}"),
    ]
    scores = score_toxicity(
        make_documents(spark, [*EDGE_CASE_ROWS, *rows]), ToxicityModel(LEXICON, 0.005)
    )
    expected = [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (10, 0.8),
        (11, 1 / 26),
    ]
    assert_rows_equal(scores.select("doc_id", "score"), expected)


@pytest.mark.usefixtures("at_scale")
def test_fit_learns_new_terms_from_bounded_sample(spark):
    def make_text(doc_id: int) -> str:
        insults = [f"grz{'xyz'[doc_id % 3]}", "brrrk"] if doc_id % 5 == 0 else []
        return " ".join([generate_text(60, doc_id), *insults])

    docs = make_documents(
        spark,
        [*EDGE_CASE_ROWS, *[(doc_id, make_text(doc_id)) for doc_id in range(10, 400)]],
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(10, 300)]
    labels = spark.createDataFrame(
        [*label_rows, *label_rows, (None, 1), (4, None)], "doc_id long, toxic int"
    )
    scores = score_toxicity(docs, fit_toxicity(docs, labels, max_examples=150))
    assert_rows_equal(
        scores.where("score >= 0.5").select("doc_id"), zip(range(10, 400, 5))
    )


def test_fit_falls_back_to_seed_terms_without_labels(spark):
    docs = make_documents(spark, [(1, "What a m0r0n"), (2, "What a day")])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert_rows_equal(
        score_toxicity(docs, model).where("score >= 0.5").select("doc_id"), [(1,)]
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    result = queries.toxicity_scores(spark, sample_dir)
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = result.toPandas().merge(labels).query("held_out")
    assert (held_out["predicted"] == held_out["toxic"]).mean() >= 0.95
    assert held_out.query("toxic == 0")["predicted"].mean() <= 0.02

    labels.loc[labels["doc_id"].isin(held_out["doc_id"]), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), result.collect())

"""Tests for license phrase detection and the containment join."""

from __future__ import annotations

import random
import re

import pytest

from territory_stats.llm import queries
from territory_stats.llm.license_texts import TEMPLATES
from territory_stats.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def extract_bigrams(text: str) -> set[tuple]:
    tokens = tokenize(text)
    return set(zip(tokens, tokens[1:]))


def find_license_notices(
    text: str | None, templates: list[tuple], threshold: float
) -> list[tuple]:
    notices, start = [], 0
    for block in re.split(r"\n[ \t\r]*\n", text or ""):
        end = start + len(tokenize(block))
        bigrams = extract_bigrams(block)
        for template_id, (label, template) in enumerate(templates):
            containment = len(bigrams & extract_bigrams(template)) / len(
                extract_bigrams(template)
            )
            if containment >= threshold:
                notices.append((start, end, template_id, label, containment))
        start = end
    return notices


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(0)

    def make_random_text(max_tokens: int, separators: list[str]) -> str:
        tokens = rng.choices("aBcdé", [8, 4, 2, 1, 1], k=rng.randint(2, max_tokens))
        return "".join(token + rng.choice(separators) for token in tokens)

    templates = [(f"label {i % 5}", make_random_text(12, [" "])) for i in range(12)]
    separators = [*" " * 20, ", ", "_", "\n", "\n\n", "\n \r\n\n"]
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, make_random_text(70, separators)) for i in range(10, 90)],
    ]
    result_df = scan_licenses(
        make_documents(spark, rows), templates, threshold=threshold
    ).drop("phrases")
    expected = [
        (doc_id, len(tokenize(text)), find_license_notices(text, templates, threshold))
        for doc_id, text in rows
    ]
    assert sum(len(row[2]) for row in expected) > 100
    assert_rows_equal(result_df, expected)


def test_query_reports_license_phrases_and_notices(spark, tmp_path):
    mit_notice = next(
        text for _, text in TEMPLATES if text.startswith("Permission is hereby")
    )
    texts = [
        "See the MIT_License,\n\nCC-BY and cc\n\nby.",
        mit_notice.replace("person", "party").replace(", ", ",\n * "),
        "Licensed under the GNU Lesser General Public License; not submit license, but apache",
        "license éapache license",
        "Licensed under CC BY-NC 4.0.",
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        queries.license_findings(spark, str(tmp_path)),
        [
            (0, 9, 3, 2, 7, "cc-by,mit", "cc-by,mit", 0.5),
            (1, 29, 0, None, None, "", "mit", 25 / 27),
            (2, 13, 0, None, None, "", "lgpl", 1.0),
            (3, 3, 0, None, None, "", "", 0.0),
            (4, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
            (5, 0, 0, None, None, "", "", 0.0),
        ],
    )

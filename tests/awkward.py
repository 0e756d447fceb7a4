"""Synthetic low-cardinality inputs with frequent ties, zeros, nulls and duplicates.

Some pages and sheets are intentionally malformed.
"""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random

from tests import inputs

CODES = ["01", "2A", "2B", "30", "971", "1000", "0030", "ZZ"]
NAMES = [
    "LÉGER Zoé",
    "LEGER ZOE",
    "ROUX Jean",
    "ROUX Jeanne",
    "CŒUR Ève",
    "COEUR Eve",
    "NOIR Paul",
]
NAN = float("nan")


def write_edge_case_inputs(data_dir: Path, seed: int) -> str:
    """Write a complete data directory of seeded random inputs and return its path."""
    rng = Random(seed)
    revisions = [
        inputs.revision(
            revision_id,
            rng.randrange(3),
            _random_crime_record(rng, 2024),
            rng.random() < 0.4,
        )
        for revision_id in range(150)
    ]
    return inputs.write_inputs(
        data_dir,
        crime_stats=_with_duplicates(
            rng, [_random_crime_record(rng, 2023) for _ in range(450)]
        ),
        crime_revisions=_with_duplicates(rng, revisions),
        cube_pages=[
            *(_random_page(rng, page_id) for page_id in range(90)),
            *_random_complete_pages(rng, 90),
        ],
        election_results=_with_duplicates(
            rng, [_random_election_result(rng) for _ in range(700)]
        ),
        report_sheets=[_random_sheet(rng, sheet_id) for sheet_id in range(40)],
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, add skew by repeating one to about a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_crime_record(rng: Random, end_year: int) -> dict:
    choice = rng.choice
    return inputs.crime_record(
        choice([*CODES, None]),
        choice([*range(2016, end_year), None]),
        choice([None, -1, 0, 0, 1, 2, 2, 3, 4, 90]),
        choice([None, NAN, 0.0, 1.0, 2.0, 2.5]),
        choice(["Vols", "Vols", "vols", "Dégâts, etc.", None]),
        code_region=choice(["01", "11", None]),
        insee_pop=choice([None, 0, 1000, 1000, 1000, 2000, 2000]),
        insee_log=choice([None, 400, 500]),
    )


def _random_election_result(rng: Random) -> dict:
    choice = rng.choice
    standard_ids = [
        f"{year}_pres_{round_code}"
        for year, round_code in product((2017, 2021, 2022), ("t1", "t2"))
    ]
    edge_case_ids = [
        "2019_pres_t1",
        "2022_pres_t1_bis",
        "2022_PRES_T1",
        "x_pres_t2",
        "2022_legi_t1",
    ]
    row = inputs.result(
        choice([*standard_ids * 3, *edge_case_ids, None, "2017_pres_t2_2021_pres_t1"]),
        choice([*CODES, None]),
        choice(NAMES),
        choice([None, -1, 0, 0, 0, 1, 1, 2, 5]),
        choice(["S1", "S1", "S2", None]),
        choice([0, 0, 14.99, 15, 31, 3000]),
        code_commune=choice(["C1", "C2", None]),
        ratio_voix_inscrits=choice([None, NAN, 0.0, 10.0, 25.0]),
        ratio_voix_exprimes=choice([None, NAN, 0.0, 50.0, 100.0]),
        liste=choice([None, "", "Élan", "ELAN", "E\N{COMBINING ACUTE ACCENT}lan "]),
    )
    return {**row, "prenom": None} if rng.random() < 0.05 else row


def _random_page(rng: Random, page_id: int) -> dict:
    dataset = rng.choice(
        [inputs.AGE, inputs.INCOME, inputs.LABOUR, inputs.LABOUR, "other/cube"]
    )
    size = rng.choice([0, 12, 25, 25])
    observations = [_random_observation(rng, dataset) for _ in range(size)]
    page = inputs.page(page_id, dataset, observations, rng.randrange(4))
    body = page["body"]
    malformed = [
        None,
        " \n",
        "<html>",
        '{"code": 500}',
        "[]",
        body[:-2],
        body + "x",
        f"[{body}]",
    ]
    malformed += [
        body.replace('"fr"', '"en"'),
        '{"observations": {}}',
        body.replace('"', "'"),
    ]
    return {**page, "body": rng.choice(malformed)} if rng.random() < 0.25 else page


def _random_complete_pages(rng: Random, first_id: int) -> list[dict]:
    """Build one page per cube covering all cells, so totals and profiles are often complete."""
    statuses = ["1", "2", "31", "33", "35", "36", "_T"]
    bands = ["Y15T24", "Y25T54"]
    cells_by_dataset = {
        inputs.AGE: [{"AGE": band} for band in (*bands, "Y_GE55")],
        inputs.INCOME: [{}],
        inputs.LABOUR: [
            {"EMPSTA_ENQ": status, "AGE": band}
            for status, band in product(statuses, [*bands, "Y55T64", "Y15T64"])
        ],
    }

    def random_value(fields: dict) -> int | None:
        is_total = {"_T", "Y15T64"} & set(fields.values())
        return rng.choice([0, 3, 9, 14] if is_total else [None, 0, 1, 1, 2, 3])

    pages = []
    for page_id, (dataset, cells) in enumerate(
        cells_by_dataset.items(), start=first_id
    ):
        observations = [
            inputs.observation(code, year, random_value(fields), **fields)
            for code, year, fields in product(CODES[:6], ("2018", "2021"), cells)
        ]
        pages.append(inputs.page(page_id, dataset, observations, fetched=1))
    return pages


def _random_observation(rng: Random, dataset: str) -> dict:
    choice = rng.choice
    fields = {
        inputs.AGE: {"AGE": choice(["Y15T24", "Y25T54", "Y_GE55", "Y_GE15", None])},
        inputs.INCOME: {
            "FILOSOFI_MEASURE": choice(["MED_SL", "MED_SL", "D1_SL", "D9_SL"])
        },
        inputs.LABOUR: {
            "AGE": choice(["Y15T24", "Y25T54", "Y55T64", "Y15T64", "Y15T64"]),
            "EMPSTA_ENQ": choice(["1", 1, "2", "31", "33", "36", "_T"]),
        },
    }.get(dataset, {"geo": "lower case", "a.b": "dotted"})
    if rng.random() < 0.2:
        regions = ["2025-REG-01", "2025-REG-11", "2025-REG-7"]
        fields["GEO"] = choice([*regions, "DEP-01", "1-DEP-2-3", None])
    if rng.random() < 0.05:
        fields["SEX"] = "F"
    period = choice(["2016", "2020", "2021"] * 4 + [2021, "2021\n", "n.d.", None])
    numeric_values = [0, 1, 1, 2, 2.5, 3, 4, 7, " 12.5 ", "1.2e+01"]
    value = choice([*numeric_values, None, "1,5", "NaN", "1d", "", True])
    observation = inputs.observation(choice(CODES[:6]), period, value, **fields)
    overrides = [None, {"TIME_PERIOD": "2016"}, {"OBS_STATUS": "M"}, {"SEX": None}]
    overrides.append({"OBS_VALUE_NIVEAU": "9"})
    return (
        {**observation, "attributes": choice(overrides)}
        if rng.random() < 0.2
        else observation
    )


def _random_sheet(rng: Random, sheet_id: int) -> dict:
    choice = rng.choice
    quarters = [
        f"T{quarter}_{year}" for year in (2019, 2020, 2021) for quarter in (1, 2, 3, 4)
    ]
    header = [choice(["Code"] * 8 + ["Zone"]), "Libellé", *rng.choices(quarters, k=9)]
    header += rng.sample(["", "Remarque", "Code", "T5_2020"], 2)
    rng.shuffle(header)

    def random_cell(column_name: str) -> str:
        if column_name == "Code":
            return choice(["1", "01", "2A", "30", "971", " 1", " ", ""])
        if column_name not in quarters:
            return choice(["Val", '"Val, ""haut""\nrive"', ""])
        rate = str(5 + quarters.index(column_name) / 4 + choice([0, 0, 0.5]))
        return choice([rate] * 25 + [f" {rate} ", "", " ", "nd", '"7,5"', "NaN"])

    records = [
        ",".join(map(random_cell, header[: choice([8, 13, 13, 13])]))
        for _ in range(choice([0, 4, 6]))
    ]
    name = choice(["Département"] * 4 + ["Région", "département "])
    published = choice([1, 2, 900])
    sheet = inputs.sheet(
        sheet_id, ",".join(header), *records, published=published, name=name
    )
    text = sheet["csv_text"]
    variants = [
        None,
        "",
        "\n",
        f"Extra\n{text}",
        text[:-7],
        text[:-1],
        text.replace("\n", "\r\n"),
    ]
    return {**sheet, "csv_text": choice([text] * 10 + variants)}

"""Builders for small raw input tables. All names and figures are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from territory_stats.sources import schemas

SCHEMAS = {
    "crime_revisions": schemas.CRIME_REVISIONS,
    "crime_stats": schemas.CRIME_STATS,
    "cube_pages": schemas.CUBE_PAGES,
    "election_results": schemas.ELECTION_RESULTS,
    "metadata_files": schemas.METADATA_FILES,
    "report_sheets": schemas.REPORT_SHEETS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DOCUMENTS = {
    "families.json": [
        {"nom": "LÉGER Zoé", "famille_politique": "gauche"},
        {"nom": "ROUX Jean", "famille_politique": "droite"},
        {"famille_politique": "droite"},
        {"nom": "CŒUR Ève", "famille_politique": "gauche"},
        {"nom": "LEGER ZOE", "famille_politique": "centre"},
    ],
    "statuses.json": [
        {"EMPSTA_ENQ": "1", "Statut_emploi": "En emploi"},
        {"EMPSTA_ENQ": 31, "Statut_emploi": "À la retraite"},
        {"EMPSTA_ENQ": "33", "Statut_emploi": "En études"},
        {"EMPSTA_ENQ": "33", "Statut_emploi": None},
    ],
    "crime_stats.json": {
        "nombre": {"nom": "Nombre", "type": "int", "description": "Faits comptés"},
        "insee_log": {"nom": "insee_log", "type": "float", "description": "Logements"},
        "ANNEE": {"nom": "annee", "type": "year"},
    },
    "election_results.json": {},
    "slices.json": {
        "young": "DS_RP_POPULATION_COMP?AGE=Y15T24&GEO=DEP&GEO=REG",
        "withheld": "DS_FILOSOFI_MEN_TP_NIVVIE?OBS_STATUS=M",
        "all_labour": "DS_RP_EMPLOI_LR_PRINC",
    },
}

AGE = "DS_RP_POPULATION_COMP"
INCOME = "DS_FILOSOFI_MEN_TP_NIVVIE"
LABOUR = "DS_RP_EMPLOI_LR_PRINC"
TOTAL_POPULATION_FILTERS = {
    AGE: {"SEX": "_T", "PCS": "_T"},
    INCOME: {
        "FILOSOFI_MEASURE": "MED_SL",
        "TPH_FISCAL": "_T",
        "UNIT_MEASURE": "EUR_YR",
    },
    LABOUR: {"SEX": "_T", "EDUC": "_T"},
}


def write_inputs(
    folder: Path, documents: Mapping | None = None, **tables: Sequence[dict]
) -> str:
    """Write the input tables to ``folder``. Documents passed as strings are stored verbatim."""
    tables["metadata_files"] = [
        {"file_name": name, "body": body if isinstance(body, str) else json.dumps(body)}
        for name, body in {**DOCUMENTS, **(documents or {})}.items()
        if body is not None
    ]
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write a Parquet file with the named input table's schema. Missing fields are null."""
    columns = map(str.split, SCHEMAS[name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def day(offset: int) -> datetime:
    return datetime(2020, 1, 1) + timedelta(days=offset)


def minute(offset: float) -> datetime:
    return datetime(2022, 4, 10, 20) + timedelta(minutes=offset)


def crime_record(
    code, annee, nombre, rate=None, indicateur="Vols", **overrides
) -> dict:
    key = {"code_departement": code, "annee": annee, "indicateur": indicateur}
    return {
        **key,
        "nombre": nombre,
        "taux_pour_mille": rate,
        "insee_pop": 1000,
        **overrides,
    }


def revision(
    revision_id: int, published: int, row: dict, withdrawn: bool = False
) -> dict:
    metadata = {
        "revision_id": revision_id,
        "published_at": day(published),
        "withdrawn": withdrawn,
    }
    return {**metadata, **row}


def result(
    election, code, name: str, voix=1, station="S1", at: float = 0, **overrides
) -> dict:
    last_name, first_name = name.split(" ", 1)
    station_key = {
        "id_election": election,
        "code_departement": code,
        "id_brut_miom": station,
    }
    vote_fields = {
        "nom": last_name,
        "prenom": first_name,
        "voix": voix,
        "reported_at": minute(at),
    }
    return {**station_key, **vote_fields, **overrides}


def observation(code: str, period, value, **dimensions) -> dict:
    return {
        "dimensions": {"GEO": f"2025-DEP-{code}", "TIME_PERIOD": period, **dimensions},
        "measures": {"OBS_VALUE_NIVEAU": {} if value is None else {"value": value}},
    }


def page(
    page_id: int, dataset: str, content: list[dict] | str | None, fetched: int = 0
) -> dict:
    """Build a cube page from observations (total population by default) or a raw text body."""
    if isinstance(content, list):
        defaults = TOTAL_POPULATION_FILTERS.get(dataset, {})
        items = [
            {**item, "dimensions": {**defaults, **item["dimensions"]}}
            for item in content
        ]
        header = {"identifier": dataset, "title": {"fr": "Démo"}}
        content = json.dumps({**header, "observations": items})
    return {
        "page_id": page_id,
        "dataset": dataset,
        "fetched_at": day(fetched),
        "body": content,
    }


def sheet(
    sheet_id: int, *records: str, published: int = 0, name: str = "Département"
) -> dict:
    """Build a report sheet, wrapping the header and data rows in the usual preamble and footer."""
    lines = [
        '"Rates, quarterly"',
        "Percent",
        "",
        *records,
        "",
        "Note one",
        "Note two",
        "Source",
    ]
    return {
        "sheet_id": sheet_id,
        "file_name": f"report_{sheet_id}.xls",
        "sheet_name": name,
        "published_at": day(published),
        "csv_text": "\n".join(lines) + "\n",
    }

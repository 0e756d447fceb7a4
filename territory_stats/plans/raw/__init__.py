"""The raw layer: landed files loaded into tables without cleaning."""

from territory_stats.plans.raw.cubes import (
    cube_field_catalog,
    cube_slices,
    raw_cube_ingest,
)
from territory_stats.plans.raw.sheets import raw_sheet_ingest, sheet_unpivot
from territory_stats.plans.raw.tables import raw_parquet_ingest

__all__ = [
    "cube_field_catalog",
    "cube_slices",
    "raw_cube_ingest",
    "raw_parquet_ingest",
    "raw_sheet_ingest",
    "sheet_unpivot",
]

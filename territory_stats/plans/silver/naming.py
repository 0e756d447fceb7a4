"""Silver column naming: measures are stored as ``[dataset]measure`` to keep lineage after joins."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from territory_stats.operators.columns import rename_columns


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Names that need no quoting in SQL: ``[revenu]moyen`` becomes ``revenu_moyen``."""
    names = [re.sub(r"^\[(\w+)\]", r"\1_", name).lower() for name in df.columns]
    return rename_columns(df, names)

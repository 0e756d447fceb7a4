"""Readers for raw statistics that have landed in storage.

The data directory stores each input as a Parquet table, ``<name>.parquet``. Sheets, cube responses
and metadata documents can instead be provided as raw files in a ``<name>`` directory.
"""

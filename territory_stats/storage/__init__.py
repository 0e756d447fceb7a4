"""Output storage: published Parquet tables, commit logs and shared scratch space."""

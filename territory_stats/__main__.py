"""CLI entry point for ``python -m territory_stats`` and ``spark-submit``."""

from territory_stats.cli import main

if __name__ == "__main__":
    main()

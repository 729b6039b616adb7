"""CLI entry point for ``python -m matledger`` and ``spark-submit``."""

from matledger.cli import main

main()

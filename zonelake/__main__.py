"""CLI entry point for ``python -m zonelake`` and ``spark-submit``."""

from zonelake.cli import main

main()

"""CLI entry point for ``python -m contrail`` and ``spark-submit``."""

from contrail.cli import main

main()

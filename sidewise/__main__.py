"""CLI entry point for ``python -m sidewise`` and ``spark-submit``."""

from sidewise.cli import main

main()

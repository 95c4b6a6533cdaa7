"""CLI entry point for ``python -m lurescan`` and ``spark-submit``."""

from lurescan.cli import main

if __name__ == "__main__":
    main()

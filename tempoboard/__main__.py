"""CLI entry point for ``python -m tempoboard`` and ``spark-submit``."""

from tempoboard.cli import main

if __name__ == "__main__":
    main()

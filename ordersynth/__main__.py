"""CLI entry point for ``python -m ordersynth`` and ``spark-submit``."""

from ordersynth.cli import main

if __name__ == "__main__":
    main()

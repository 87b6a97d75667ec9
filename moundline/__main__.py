"""CLI entry point for ``python -m moundline`` and ``spark-submit``."""

from moundline.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m seriesloom`` and ``spark-submit``."""

from seriesloom.cli import main

if __name__ == "__main__":
    main()

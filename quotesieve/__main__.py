"""Entry point for ``python -m quotesieve`` and ``spark-submit``."""

from quotesieve.cli import main

if __name__ == "__main__":
    main()

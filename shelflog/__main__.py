"""CLI entry point for ``python -m shelflog`` and ``spark-submit``."""

from shelflog.cli import main

if __name__ == "__main__":
    main()

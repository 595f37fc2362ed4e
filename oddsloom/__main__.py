"""CLI entry point. Run with ``python -m oddsloom``, or pass this file to ``spark-submit``."""

from oddsloom.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m foldsmith`` and ``spark-submit foldsmith/__main__.py``."""

from foldsmith.cli import main

if __name__ == "__main__":
    main()

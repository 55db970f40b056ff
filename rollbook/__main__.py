"""Entry point for ``python -m rollbook`` and for ``spark-submit``."""

from rollbook.cli import main

if __name__ == "__main__":
    main()

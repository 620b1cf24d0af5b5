"""Entry point for ``python -m changefold`` and ``spark-submit``."""

from changefold.cli import main

if __name__ == "__main__":
    main()

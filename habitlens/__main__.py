"""Entry point for ``python -m habitlens`` and ``spark-submit``."""

from habitlens.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m farewell`` and ``spark-submit``."""

from farewell.cli import main

if __name__ == "__main__":
    main()

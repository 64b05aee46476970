"""Entry point for ``python -m changeflow`` and ``spark-submit changeflow/__main__.py``."""

from changeflow.cli import main

if __name__ == "__main__":
    main()

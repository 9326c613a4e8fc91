"""CLI entry point for ``python -m playlytics`` and ``spark-submit``."""

from playlytics.cli import main

if __name__ == "__main__":
    main()

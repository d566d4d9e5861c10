"""CLI entry point for ``python -m seriesflow`` and ``spark-submit``."""

import sys

from seriesflow.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m tillstar`` and ``spark-submit``."""

import sys

from tillstar.cli import main

if __name__ == "__main__":
    sys.exit(main())

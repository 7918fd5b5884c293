"""CLI entry point for ``python -m lanewright`` and ``spark-submit``."""

import sys

from lanewright.cli import main

if __name__ == "__main__":
    sys.exit(main())

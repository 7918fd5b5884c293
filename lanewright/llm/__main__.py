"""Entry point for running the corpus CLI with ``python -m lanewright.llm``."""

import sys

from lanewright.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

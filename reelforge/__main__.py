"""Entry point for `python -m reelforge` and for spark-submit."""

import sys

from reelforge.cli import main

if __name__ == "__main__":
    sys.exit(main())

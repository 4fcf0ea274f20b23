"""CLI entry point. Run `python -m ratelock --help`, or pass this file to spark-submit."""

import sys

from ratelock.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m parcelclock`` and ``spark-submit``."""

import sys

from parcelclock.cli import main

if __name__ == "__main__":
    sys.exit(main())

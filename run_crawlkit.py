"""Launcher for spark-submit; see ``crawlkit.cli`` for the commands."""

import sys

from crawlkit.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point."""

import sys

from playlens.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m authpulse`` and ``spark-submit authpulse/__main__.py``."""

import sys

from authpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())

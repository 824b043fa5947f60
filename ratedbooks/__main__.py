"""Entry point for ``python -m ratedbooks`` and for spark-submit."""

import sys

from ratedbooks.cli import main

if __name__ == "__main__":
    sys.exit(main())

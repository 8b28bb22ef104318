"""Entry point for ``python -m reeltrace`` and ``spark-submit``."""

import sys

from reeltrace.cli import main

if __name__ == "__main__":
    sys.exit(main())

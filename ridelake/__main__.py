"""Entry point for ``python -m ridelake`` and ``spark-submit``."""

import sys

from ridelake.cli import main

if __name__ == "__main__":
    sys.exit(main())

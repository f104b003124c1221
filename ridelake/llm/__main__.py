"""Entry point for ``python -m ridelake.llm``."""

import sys

from ridelake.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())

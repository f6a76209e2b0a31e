"""Entry point for ``python -m haulcast`` and ``spark-submit``."""

import sys

from haulcast.cli import main

if __name__ == "__main__":
    sys.exit(main())

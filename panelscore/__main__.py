"""Entry point for ``python -m panelscore`` and for ``spark-submit``."""

import sys

from panelscore.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m retailmart`` and ``spark-submit``."""

import sys

from retailmart.cli import main

if __name__ == "__main__":
    sys.exit(main())

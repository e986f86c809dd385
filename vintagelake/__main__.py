"""Entry point for ``python -m vintagelake`` and ``spark-submit``."""

import sys

from vintagelake.cli import main

if __name__ == "__main__":
    sys.exit(main())

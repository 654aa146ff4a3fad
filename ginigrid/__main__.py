"""Entry point for ``python -m ginigrid`` and ``spark-submit``."""

import sys

from ginigrid.cli import main

if __name__ == "__main__":
    sys.exit(main())

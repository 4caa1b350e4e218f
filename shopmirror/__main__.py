"""Entry point for ``python -m shopmirror`` and ``spark-submit``."""

import sys

from shopmirror.cli import main

if __name__ == "__main__":
    sys.exit(main())

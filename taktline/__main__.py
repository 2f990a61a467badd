"""Entry point for ``python -m taktline`` and ``spark-submit``."""

import sys

from taktline.cli import main

if __name__ == "__main__":
    sys.exit(main())

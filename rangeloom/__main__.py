"""Entry point: ``python -m rangeloom``, or ``spark-submit rangeloom/__main__.py`` on a cluster."""

import sys

from rangeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

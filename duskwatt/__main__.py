"""Entry point for `python -m duskwatt` and for `spark-submit`."""

import sys

from duskwatt.cli import main

if __name__ == "__main__":
    sys.exit(main())

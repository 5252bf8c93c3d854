"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m redtag``."""

import sys

from redtag.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m redtag``."""

import sys

from redtag.cli import main

sys.exit(main())

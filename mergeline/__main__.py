"""Entry point for ``python -m mergeline`` and ``spark-submit mergeline/__main__.py``."""

import sys

from mergeline.cli import main

sys.exit(main())

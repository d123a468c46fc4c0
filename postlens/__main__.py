"""Entry point for ``python -m postlens``. This file can also be passed to ``spark-submit``."""

import sys

from postlens.cli import main

sys.exit(main())

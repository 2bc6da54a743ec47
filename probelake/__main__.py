"""CLI entry point for ``python -m probelake`` and ``spark-submit``."""

import sys

from probelake.cli import main

sys.exit(main())

"""Entry point for `python -m wickyard` and spark-submit."""

import sys

from wickyard.cli import main

sys.exit(main())

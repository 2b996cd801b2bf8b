"""Entry point for ``python -m meterhouse`` and for spark-submit."""

import sys

from meterhouse.cli import main

sys.exit(main())

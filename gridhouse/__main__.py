"""Run as `python -m gridhouse`, or pass this file to `spark-submit`."""

import sys

from gridhouse.cli import main

sys.exit(main())

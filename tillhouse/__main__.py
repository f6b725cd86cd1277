"""Run a job or a query: `python -m tillhouse --help`."""

import sys

from tillhouse.cli import main

sys.exit(main())

"""Entry point for `python -m fluvane` and for `spark-submit`."""

import sys

from fluvane.cli import main

sys.exit(main())

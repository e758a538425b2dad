"""``python -m labelsieve``: run one cleaning run from the command line."""

import sys

from labelsieve.cli import main

sys.exit(main())

"""`python -m parkflow`: see `parkflow.cli`."""

import sys

from .cli import main

sys.exit(main())

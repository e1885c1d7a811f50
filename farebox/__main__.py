"""``python -m farebox``: see ``farebox.cli``."""

import sys

from farebox.cli import main

main(sys.argv[1:])

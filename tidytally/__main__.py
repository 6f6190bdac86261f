"""Entry point for ``python -m tidytally``."""

from tidytally.cli import main

main()

"""CLI entry point for `python -m gridlake` and `spark-submit`."""

from gridlake.cli import main

main()

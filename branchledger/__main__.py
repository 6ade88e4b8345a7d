"""CLI entry point for `python -m branchledger` and `spark-submit`."""

import sys

from branchledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

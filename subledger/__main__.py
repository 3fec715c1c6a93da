"""Entry point for `python -m subledger` and `spark-submit`."""

import sys

from subledger.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

"""Run with `python -m swipelake`, or pass this file to `spark-submit`."""

import sys

from swipelake.cli import main

if __name__ == "__main__":
    sys.exit(main())

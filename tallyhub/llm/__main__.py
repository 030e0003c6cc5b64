"""Run a corpus report from the command line."""

import sys

from tallyhub.cli import main
from tallyhub.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(queries, name) for name in queries.__all__}))

"""CLI entry point: ``python -m tallyhub``."""

from tallyhub.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

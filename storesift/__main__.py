"""CLI entry point for `python -m storesift` and spark-submit."""

from storesift.cli import main

if __name__ == "__main__":
    main()

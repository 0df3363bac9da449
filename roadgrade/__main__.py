"""CLI entry point for `python -m roadgrade` and `spark-submit`."""

from roadgrade.cli import main

if __name__ == "__main__":
    main()

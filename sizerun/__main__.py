"""CLI entry point for `python -m sizerun` and `spark-submit sizerun/__main__.py`."""

from sizerun.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point: run ``python -m shiftline`` or pass this file to ``spark-submit``."""

from shiftline.cli import main

if __name__ == "__main__":
    main()

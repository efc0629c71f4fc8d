"""CLI entry point. Run `python -m pagemill` or pass this file to spark-submit."""

from pagemill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

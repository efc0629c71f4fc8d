"""Entry point for `python -m pagemill.llm` and spark-submit."""

from pagemill.llm.commands import main

if __name__ == "__main__":
    raise SystemExit(main())

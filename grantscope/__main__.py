"""Entry point for ``python -m grantscope`` and for spark-submit."""

from grantscope.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""CLI entry point. Run ``python -m sparkmart`` or pass this file to spark-submit."""

from sparkmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

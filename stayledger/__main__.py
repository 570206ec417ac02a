"""CLI entry point. Run with ``python -m stayledger`` or pass this file to ``spark-submit``."""

from stayledger.cli import main

raise SystemExit(main())

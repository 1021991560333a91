"""Entry point for ``python -m tallystar``."""

from tallystar.cli import main

raise SystemExit(main())

"""Command-line entry point."""

from stationlake.cli import main

raise SystemExit(main())

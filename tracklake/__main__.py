"""`python -m tracklake list` / `python -m tracklake run JOB DATA_DIR OUTPUT`."""

from tracklake.cli import main

raise SystemExit(main())

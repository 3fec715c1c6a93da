"""Command-line interface: `main` defines the arguments and `commands` runs the jobs."""

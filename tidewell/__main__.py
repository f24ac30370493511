"""Command-line entry point, which can also be passed to ``spark-submit``."""

from tidewell.cli import main

main()

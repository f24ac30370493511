"""Command-line interface: ``python -m tidewell.llm JOB --input FOLDER --output FOLDER``."""

from tidewell.cli import run_command
from tidewell.llm.jobs import JOBS

run_command("tidewell.llm", {job.__name__: job for job in JOBS})

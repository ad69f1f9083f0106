"""Command-line entry point: ``python -m footfall.llm JOB DATA_DIR [--save-to PATH]``."""

from footfall.cli import main
from footfall.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})

"""Run a corpus job from the command line: ``python -m seatpost.llm JOB DATA_DIR [options]``."""

from seatpost.cli import main
from seatpost.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

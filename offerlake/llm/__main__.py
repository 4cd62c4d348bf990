"""Run one corpus job from the command line."""

from offerlake.cli import main
from offerlake.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)

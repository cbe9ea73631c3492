"""Run a training-data job: ``python -m rollbook.llm JOB --source FOLDER``."""

from rollbook.cli import main
from rollbook.jobs import jobs_of

if __name__ == "__main__":
    main(jobs=jobs_of("llm"))

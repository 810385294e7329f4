"""CLI entry point for the training-data jobs: ``python -m keyloom.llm JOB --data FOLDER --result FOLDER``."""

from keyloom.cli import main
from keyloom.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})

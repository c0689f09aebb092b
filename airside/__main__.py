"""Run a job: ``python -m airside JOB --help``."""

from airside.cli import main

if __name__ == "__main__":
    main()

"""Run a corpus report from the command line: ``python -m wearline.llm REPORT DATA_DIR [--output-dir DIR]``."""

from wearline.cli import discover_jobs, main
from wearline.llm import reports

if __name__ == "__main__":
    main(jobs=discover_jobs(reports))

"""Command-line entry point for the corpus queries: ``python -m matchmill.llm``."""

from matchmill.cli import main
from matchmill.jobs import get_module_jobs
from matchmill.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))

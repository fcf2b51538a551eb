"""Run one of the corpus queries from the command line."""

from changeloom.cli import discover_jobs, main
from changeloom.llm import queries

if __name__ == "__main__":
    main(commands=discover_jobs(queries))

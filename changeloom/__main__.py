"""Run a job with ``python -m changeloom``, or pass this file to ``spark-submit``."""

from changeloom.cli import main

if __name__ == "__main__":
    main()

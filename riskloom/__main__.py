"""Run a job with ``python -m riskloom``, or by passing this file to ``spark-submit``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()

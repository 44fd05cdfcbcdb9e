"""Run a job with ``python -m yardline``, or pass this file to spark-submit."""

from yardline.cli import main

if __name__ == "__main__":
    main()

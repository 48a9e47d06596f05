"""CLI entry point. Run with ``python -m ebbflow``, or submit this file with ``spark-submit``."""

from ebbflow.cli import main

if __name__ == "__main__":
    main()

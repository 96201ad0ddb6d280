"""CLI entry point for ``python -m cabinpulse`` and ``spark-submit``."""

from cabinpulse.cli import main

if __name__ == "__main__":
    main()

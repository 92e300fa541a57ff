"""Entry point for ``python -m alarmweave`` and for spark-submit."""

from alarmweave.cli import main

if __name__ == "__main__":
    main()

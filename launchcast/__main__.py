"""Entry point for ``python -m launchcast`` and ``spark-submit``."""

from launchcast.cli import main

if __name__ == "__main__":
    main()

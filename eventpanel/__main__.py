"""Entry point for ``python -m eventpanel`` and ``spark-submit``."""

from eventpanel.cli import main

if __name__ == "__main__":
    main()

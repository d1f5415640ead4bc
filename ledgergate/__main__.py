"""Entry point for ``python -m ledgergate`` and for ``spark-submit``."""

from ledgergate.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m ticketmill`` and for ``spark-submit``."""

from ticketmill.cli import main

if __name__ == "__main__":
    main()

"""The entry point for ``python -m seatpost`` and for spark-submit."""

from seatpost.cli import main

if __name__ == "__main__":
    main()

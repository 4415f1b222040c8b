"""CLI entry point. Run `python -m pricemill`, or pass this file to `spark-submit`."""

from pricemill.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m visitweave` and `spark-submit`."""

from visitweave.cli import main

if __name__ == "__main__":
    main()

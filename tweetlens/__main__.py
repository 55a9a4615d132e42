"""CLI entry point for ``python -m tweetlens`` and ``spark-submit``."""

from tweetlens.cli import main

if __name__ == "__main__":
    main()

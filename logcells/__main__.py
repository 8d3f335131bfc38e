"""Entry point for ``python -m logcells`` and ``spark-submit``."""

from logcells.cli import main

if __name__ == "__main__":
    main()

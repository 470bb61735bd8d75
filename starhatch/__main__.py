"""Entry point for ``python -m starhatch`` and ``spark-submit``."""

from starhatch.cli import main

if __name__ == "__main__":
    main()

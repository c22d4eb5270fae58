"""Entry point for ``python -m matchmill`` and ``spark-submit``."""

from matchmill.cli import main

if __name__ == "__main__":
    main()

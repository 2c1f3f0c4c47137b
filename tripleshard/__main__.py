"""Entry point for ``python -m tripleshard`` and ``spark-submit``."""

from tripleshard.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m cellwake`` and for ``spark-submit``."""

from cellwake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m mastlens`` and ``spark-submit``."""

from mastlens.cli import main

if __name__ == "__main__":
    main()

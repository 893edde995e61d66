"""Entry point for ``python -m clicksieve``."""

from clicksieve.cli import main

if __name__ == "__main__":
    main()

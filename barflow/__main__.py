"""Entry point for ``python -m barflow``."""

from barflow.cli import main

if __name__ == "__main__":
    main()

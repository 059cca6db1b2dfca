"""CLI entry point for ``python -m hourlake``."""

from hourlake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m chatmere`."""

from chatmere.cli import main

if __name__ == "__main__":
    main()

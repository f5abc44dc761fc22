"""CLI entry point, also used as the spark-submit application file."""

from halfstar.cli import main

if __name__ == "__main__":
    main()

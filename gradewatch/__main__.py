"""Entry point for ``python -m gradewatch`` and ``spark-submit gradewatch/__main__.py``."""

from gradewatch.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m gradewatch.llm``."""

from gradewatch.llm.cli import main

if __name__ == "__main__":
    main()

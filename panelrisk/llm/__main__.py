"""Entry point for `python -m panelrisk.llm`, which runs one corpus query."""

from panelrisk import llm
from panelrisk.cli import main

if __name__ == "__main__":
    main(package=llm)

"""CLI entry point for the corpus operators: ``python -m vigilist.llm --help``."""

from vigilist.llm.cli import main

main()

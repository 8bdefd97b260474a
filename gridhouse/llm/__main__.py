"""Run as `python -m gridhouse.llm`, or pass this file to `spark-submit`."""

from gridhouse.llm.cli import main

main()

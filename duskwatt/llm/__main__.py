"""Entry point for `python -m duskwatt.llm` and `spark-submit`."""

from duskwatt.llm.cli import main

main()

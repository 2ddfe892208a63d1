"""Entry point for running the text operators with ``python -m txnrisk.llm`` or ``spark-submit``."""

from txnrisk.llm.cli import main

if __name__ == "__main__":
    main()

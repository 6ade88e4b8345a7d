"""Entry point for `python -m branchledger.llm` and `spark-submit`."""

from branchledger.llm.cli import main

if __name__ == "__main__":
    main()

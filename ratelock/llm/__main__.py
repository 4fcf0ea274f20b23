"""Entry point for `python -m ratelock.llm`."""

from ratelock.llm.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m aislewise.llm`."""

from aislewise.llm.cli import run_operator

if __name__ == "__main__":
    run_operator()

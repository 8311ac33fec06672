"""Run the command line: ``python -m payledger``."""

from payledger.cli import main

main()

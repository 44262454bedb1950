"""Entry point for `python -m ledger_audit`."""

from ledger_audit.cli import main

if __name__ == "__main__":
    main()

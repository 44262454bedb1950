"""Models trained on ledger data and auditor verdicts."""

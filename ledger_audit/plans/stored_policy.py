"""Persist a job's initial policy so later runs cannot mix in scores from a different policy."""

from pyspark.sql import SparkSession

from ledger_audit.operators.rules import Policy
from ledger_audit.sources import files

_POLICY_FILE = "_policy.json"


def store_policy(spark: SparkSession, directory: str, policy: Policy) -> None:
    """Write the policy to `directory` in the file format accepted by `--policy`."""
    files.write_marker(spark, f"{directory}/{_POLICY_FILE}", policy.describe())


def require_matching_policy(
    spark: SparkSession, directory: str, policy: Policy
) -> None:
    """Raise a ValueError unless `policy` matches the one stored in `directory`."""
    stored_policy = files.read_marker(spark, f"{directory}/{_POLICY_FILE}")
    if stored_policy != policy.describe():
        raise ValueError(
            f"{directory} was made under another policy: {stored_policy or 'none is noted'}"
        )

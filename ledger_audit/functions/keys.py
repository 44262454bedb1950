"""Record keys and deterministic key hashing that is independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.schema import KEY


def record_key(number: Column | str, prefix: str = "TXN", width: int = 5) -> Column:
    """Build a key from a prefix and a zero-padded number. Longer numbers are never truncated."""
    padded = F.when(F.isnotnull(number), F.format_string(f"%0{width}d", number))
    return F.concat(F.lit(prefix), padded)


def key_digest(seed: int | str, key_col: str = KEY) -> Column:
    """Return the hex MD5 digest of `<seed>:<key>`, which is reproducible outside Spark."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col))


def key_hash_bucket(seed: int | str, num_buckets: int, key_col: str = KEY) -> Column:
    """Return a deterministic bucket in [0, `num_buckets`) from the digest's first 32 bits."""
    return (
        F.conv(F.substring(key_digest(seed, key_col), 1, 8), 16, 10).cast("bigint")
        % num_buckets
    )

"""Impute missing regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.lookup import join_lookups
from ledger_audit.operators.rules import MISSING_REGION
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize

# (grouping keys, minimum sample size) in fallback order, most specific first.
PEER_GROUPS = (
    (("product", "channel"), 30),
    (("product",), 20),
    (("channel",), 20),
    (("everyone",), 1),
)
_PEER_KEYS = ("product", "channel", "everyone")


def impute_regions(ledger: DataFrame, held_out: Column) -> DataFrame:
    """Predict the region of records that have none (`missing`) or are `held_out` (`test`).

    The prediction is the most frequent region in the most specific peer group with enough training
    rows. `confidence` is that region's count / (group size + 1), which penalizes small groups.
    """
    split = (
        F.when(F.expr(MISSING_REGION), "missing")
        .when(held_out, "test")
        .otherwise("train")
    )
    records = ledger.withColumns({"data_split": split, "everyone": F.lit(True)})
    train = records.filter("data_split = 'train'")
    counts = materialize(train.groupBy(*_PEER_KEYS, "region").count(), "regions")

    to_impute = records.filter("data_split != 'train'").select(
        KEY, "data_split", *_PEER_KEYS
    )
    lookups = {
        f"guess_{rank}": (
            _most_frequent_region(counts, keys, min_peers, f"guess_{rank}"),
            keys,
        )
        for rank, (keys, min_peers) in enumerate(PEER_GROUPS)
    }
    imputed = join_lookups(to_impute, lookups.values()).withColumn(
        "guess", F.coalesce(*lookups)
    )
    return imputed.selectExpr(
        KEY,
        "data_split",
        "guess.region AS predicted_region",
        "coalesce(guess.share, 0) AS confidence",
    )


def _most_frequent_region(
    counts: DataFrame, keys: Sequence[str], min_peers: int, alias: str
) -> DataFrame:
    return (
        counts.groupBy(*keys, "region")
        .agg(F.expr("sum(count) AS count"))
        .groupBy(*keys)
        .agg(
            F.expr("min(struct(-count AS negated, region)) AS top"),
            F.expr("sum(count) AS peers"),
        )
        .filter(f"peers >= {min_peers}")
        .selectExpr(
            *keys, f"struct(top.region, -top.negated / (peers + 1) AS share) AS {alias}"
        )
    )

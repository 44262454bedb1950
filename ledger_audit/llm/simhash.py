"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated and self-joined on their Golay keys (see `golay`). Each candidate pair
is verified, and the resulting edges are grouped into connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledger_audit.llm import golay
from ledger_audit.llm.arrays import list_column
from ledger_audit.llm.components import connected_components
from ledger_audit.llm.tasks import sliced_arrow_udf, temp_column_name, text_bytes
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.sources.scratch import materialize

SEED = 42
# Fingerprints that share a key with more than this many others are linked without a self-join.
MAX_PAIRWISE_BUCKET_SIZE = 8

_KEY_BATCH_SIZE = 10_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash by bitwise majority vote over its shingles' XXH64 hashes.

    Shingles are n-grams of `shingle_words` words, ASCII-lowercased and joined by spaces, including
    duplicates. A shorter text is a single shingle. Tied bits are 0, and a text that is null or has
    no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def fingerprint_slice(texts: pa.Array) -> list:
        return [
            _simhash(doc.lower().split(), shingle_words) for doc in texts.to_pylist()
        ]

    return sliced_arrow_udf(fingerprint_slice, "long")(text_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `id_col`, `fingerprint` and `component_id` (the component's smallest id) per row.

    Fingerprints are linked if their Hamming distance is at most `max_distance` (0, 1 or 2). Null
    and empty texts have fingerprint 0 and are linked normally; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are linked normally, but `component_id` is
    null only if every id in the component is. Other columns are dropped, and empty input gives an
    empty result. Runs the search eagerly and materializes the results in the shared folder.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    with_roots = materialize(
        _with_component_roots(fingerprints, max_distance), "groups"
    )
    components = with_roots.groupBy("root").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    return join_lookup(
        with_roots, components.filter("size > 1").drop("size"), ["root"]
    ).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`.

    The row with the smallest id is kept, nulls last; ties are broken by a hash of the text.
    """
    # Use a string join key: a struct would be cast for the join, shuffling the texts a second time.
    join_key = F.concat_ws(
        ":", F.xxhash64(text_bytes(text_col)), F.col(id_col).cast("string")
    )
    sort_key = F.struct(
        F.col(id_col).isNull().alias("no_id"),
        F.col(id_col).alias("id"),
        join_key.alias("identity"),
    )
    fingerprints = docs.select(
        sort_key.alias("row"), fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    key_col = temp_column_name()
    canonical = (
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("row").alias("first"))
    )
    deduped = docs.withColumn(key_col, join_key).dropDuplicates([key_col])
    return deduped.join(
        canonical.select(F.col("first.identity").alias(key_col)), key_col
    ).drop(key_col)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges `(a, b)` that connect all `fingerprint` values within `max_distance` bits.

    Every edge is within that Hamming distance. Dense clusters may omit transitively implied edges.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )

    def compute_keys(values: pa.Array) -> pa.Array:
        return list_column(*golay.fuzzy_keys(values.to_numpy()))

    keys = sliced_arrow_udf(compute_keys, "array<long>", _KEY_BATCH_SIZE)(F.col("a"))
    keyed = (
        fingerprints.select(F.col("fingerprint").alias("a"))
        .distinct()
        .withColumn("keys", keys)
    )
    # A key determines all but a few bits, so bucket size is bounded regardless of corpus size.
    bucket_size = F.count("*").over(Window.partitionBy("key"))
    bucketed = keyed.select("a", F.explode("keys").alias("key")).withColumn(
        "others", bucket_size - 1
    )
    collisions = materialize(bucketed.filter("others > 0"), "shared-keys")

    small_buckets = collisions.filter(F.col("others") <= MAX_PAIRWISE_BUCKET_SIZE).drop(
        "others"
    )
    pairs = (
        small_buckets.join(small_buckets.withColumnRenamed("a", "b"), "key")
        .filter("a < b")
        .select("a", "b")
    )
    hot_key_fingerprints = (
        collisions.filter(F.col("others") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("a")
        .distinct()
    )
    candidates = pairs.union(_links_by_midpoint(hot_key_fingerprints))
    return candidates.filter(F.expr("bit_count(a ^ b)") <= max_distance)


def _links_by_midpoint(fingerprints: DataFrame) -> DataFrame:
    """Link all fingerprints within one bit of a common midpoint, in linear time.

    Any two fingerprints within two bits share such a midpoint, and the at most 65 around it are
    within two bits of each other. A star graph is therefore enough: each is linked to one member,
    which is the midpoint itself if present.
    """
    flip_masks = F.array(
        *(F.expr(f"shiftleft(1L, {bit})") for bit in range(64)), F.lit(0)
    )
    by_midpoint = fingerprints.withColumn("flip", F.explode(flip_masks)).groupBy(
        F.expr("a ^ flip")
    )
    stars = by_midpoint.agg(
        F.collect_list("a").alias("members"),
        F.min_by("a", F.bit_count("flip")).alias("b"),
    )
    return stars.filter(F.size("members") > 1).select(
        F.explode("members").alias("a"), "b"
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = connected_components(fingerprint_links(fingerprints, max_distance))
    joined = join_lookup(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

"""Remove boilerplate lines that appear on too large a fraction of a host's pages.

Only built-in DataFrame functions are used. Lines are counted by hash with map-side aggregation,
so neither a large host nor a frequent line causes task skew. Texts are shuffled once, by page key,
to join them with the indices of the lines to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.tasks import as_column, temp_column_name
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.sources.scratch import materialize

# Leading and trailing whitespace is ignored when comparing lines.
_TRIM_CHARS = " \t\r\x0b\x0c"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL; null if it has none or cannot be parsed."""
    return F.lower(F.try_parse_url(as_column(url), F.lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_cols: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, or a small host would lose all its text.
    It counts once per page, and all its occurrences are removed. Blank lines and lines at exactly
    `max_ratio` are kept. `text_col` is replaced; `count_cols` hold total and dropped line counts.

    Every row counts as a page and is kept, even if all its lines are removed; this includes
    duplicate rows and null ids. Null hosts are grouped together. Null or empty text has no lines
    and is unchanged. Runtime is linear in text length. Other columns pass through, and empty input
    gives empty output. Line counts are computed eagerly and materialized in the scratch directory.
    """
    text = F.col(text_col).cast("string")
    host = as_column(host)
    lines = F.split(text, "\n")
    # Rows with the same page key have the same lines removed, so the id need not be unique.
    page_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(host.isNull(), host, text).alias("body")
    )
    pages = materialize(
        docs.select(
            page_key.alias("page"),
            host.alias("host"),
            F.transform(lines, _hash_line).alias("lines"),
        ),
        "line-keys",
    )
    occurrences = pages.select(
        "page", "host", F.posexplode("lines").alias("number", "line")
    )
    boilerplate = _find_frequent_lines(pages, max_ratio, min_pages)
    matches = join_lookup(
        occurrences.dropna(subset="line"), boilerplate, ["host", "line"], "inner"
    )

    key_col = temp_column_name()
    indices_col = temp_column_name()
    lines_col = temp_column_name()
    lines_to_drop = matches.groupBy(F.col("page").alias(key_col)).agg(
        F.sort_array(F.collect_set("number")).alias(indices_col)
    )
    joined = (
        docs.withColumn(key_col, page_key)
        .join(lines_to_drop, key_col, "left")
        .withColumn(lines_col, lines)
    )
    is_unchanged = F.col(indices_col).isNull()
    return joined.withColumns(
        {
            text_col: F.when(is_unchanged, text).otherwise(
                _remove_lines(F.col(lines_col), F.col(indices_col))
            ),
            count_cols[0]: F.when(text != "", F.size(lines_col))
            .otherwise(0)
            .cast("long"),
            count_cols[1]: F.when(is_unchanged, 0)
            .otherwise(F.size(indices_col))
            .cast("long"),
        }
    ).drop(key_col, indices_col, lines_col)


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    pages_per_host = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    pages_per_line = (
        pages.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .dropna(subset="line")
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    page_counts = join_lookup(
        materialize(pages_per_line, "line-counts"), pages_per_host, ["host"], "inner"
    )
    is_frequent = F.col("line_pages") / F.col("host_pages") > max_ratio
    return page_counts.filter(is_frequent).select("host", "line")


def _remove_lines(lines: Column, indices: Column) -> Column:
    """Remove the lines at the sorted, zero-based `indices` and join the rest with newlines."""
    segments = F.zip_with(
        F.array_prepend(indices, -1),
        F.array_append(indices, F.size(lines)),
        lambda prev_index, next_index: F.slice(
            lines, prev_index + 2, next_index - prev_index - 1
        ),
    )
    return F.array_join(F.flatten(segments), "\n")

"""Ingest uploaded CSV lines as typed records, quarantining lines that cannot be parsed."""

from pyspark.sql import DataFrame

from ledger_audit.operators.uploads import parse_lines, classify_lines


def ingest_uploads(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse and write all lines in one pass, and return them with their status and values.

    Typed records go to `<output_dir>/lines/kind=records`, malformed and unparseable lines with
    their original text to `kind=quarantine`, and headers and blank lines to `kind=skipped`.
    """
    classified = classify_lines(parse_lines(lines))
    writer = classified.write.option("partitionOverwriteMode", "static")
    writer.parquet(f"{output_dir}/lines", mode="overwrite", partitionBy="kind")
    written = lines.sparkSession.read.schema(classified.schema).parquet(
        f"{output_dir}/lines"
    )
    return written.drop("line", "kind")

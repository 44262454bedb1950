"""Load an export into a keyed catalog table and run the reconciliation queries against it."""

from pyspark.sql import DataFrame

from ledger_audit.operators import exports, reconciliation
from ledger_audit.sources.catalog import create_ledger_table, read_ledger_table
from ledger_audit.sources.publication import publish, read_published, run_concurrently
from ledger_audit.sources.scratch import materialize, scratch_scope

# The column summed for each result's control total.
RESULT_REVENUE_COLUMNS = {
    "region_reconciliation": "total_revenue",
    "negative_revenue_records": "revenue",
    "cost_overruns": "revenue",
    "revenue_spikes": "revenue",
    "zero_unit_sales": "revenue",
    "monthly_reconciliation": "total_revenue",
    "product_issue_counts": None,
}


def build_reconciliation_results(ledger: DataFrame) -> dict[str, DataFrame]:
    """Return the seven reconciliation query results for a ledger, keyed by name."""
    return {
        "region_reconciliation": reconciliation.region_reconciliation(ledger),
        "negative_revenue_records": reconciliation.negative_revenue_records(ledger),
        "cost_overruns": reconciliation.cost_overruns(ledger),
        "revenue_spikes": reconciliation.revenue_spikes(ledger),
        "zero_unit_sales": reconciliation.zero_unit_sales(ledger),
        "monthly_reconciliation": reconciliation.monthly_reconciliation(ledger),
        "product_issue_counts": reconciliation.product_issue_counts(ledger),
    }


def load_export(
    export: DataFrame, database: str, table: str, output_dir: str
) -> DataFrame:
    """Recreate `database.table` from an export and return it as read from the catalog.

    Identical rows are deduplicated. Rows that violate a column type or the key constraint are
    written to `<output_dir>/quarantine` with a reason. Data files are stored in
    `<output_dir>/tables`, so a rerun overwrites them even if the table is no longer in the catalog.
    """
    spark = export.sparkSession
    with scratch_scope(spark):
        candidates = materialize(exports.deduplicate_candidates(export), "candidates")
        accepted = exports.get_accepted_records(candidates)
        rejected = exports.get_rejected_rows(
            export, exports.get_conflicting_ids(candidates)
        )
        run_concurrently(
            spark,
            [
                lambda: create_ledger_table(
                    accepted, database, table, f"{output_dir}/tables"
                ),
                lambda: rejected.write.parquet(
                    f"{output_dir}/quarantine", mode="overwrite"
                ),
            ],
        )
    return read_ledger_table(spark, database, table)


def reconcile_export(
    export: DataFrame,
    database: str,
    table: str,
    output_dir: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Load an export, publish the seven results to `<output_dir>/results`, and return them."""
    spark = export.sparkSession
    ledger = load_export(export, database, table, output_dir)
    with scratch_scope(spark):
        publish(
            build_reconciliation_results(ledger), f"{output_dir}/results", file_format
        )
    return read_published(spark, f"{output_dir}/results")

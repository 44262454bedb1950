"""Match returns to the sales they reverse, since the journal does not link them."""

from pyspark.sql import DataFrame

from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize

_IS_SALE = "(units_sold > 0 AND revenue > 0)"
_IS_RETURN = "(units_sold < 0 AND revenue < 0)"
_POSTING_ORDER = ("posted_at", "entry_id")


def match_returns_to_sales(journal: DataFrame) -> DataFrame:
    """Pair each return with the `sale_id` and `sold_at` of the latest unreturned matching sale.

    A sale matches if it has the same region, product and channel and exactly opposite units and
    revenue. Matching is LIFO, but no task has to replay the stack: a running sum gives each entry
    its stack height, and a return is paired with the previous entry at the same height.
    """
    match_key = "to_json(struct(region, product, channel, abs(bigint(units_sold)), abs(revenue)))"
    entries = journal.filter(f"posted_at IS NOT NULL AND ({_IS_SALE} OR {_IS_RETURN})")
    stack_deltas = entries.selectExpr(
        f"{match_key} AS offer", *_POSTING_ORDER, "int(sign(units_sold)) AS move"
    )
    running_sums = scan_in_order(
        stack_deltas, "offer", _POSTING_ORDER, sums_before={"below": "move"}
    )
    stack_heights = running_sums.selectExpr(
        "offer", *_POSTING_ORDER, "move", "below + greatest(move, 0) AS height"
    )

    candidate_pairs = scan_in_order(
        materialize(stack_heights, "stacks"),
        "offer",
        ["height", *_POSTING_ORDER],
        previous={"sale": "struct(height, entry_id, posted_at)"},
    )
    matches = candidate_pairs.filter("move < 0 AND sale.height = height").selectExpr(
        "entry_id AS return_id", "sale.entry_id AS sale_id", "sale.posted_at AS sold_at"
    )
    returns = journal.filter("units_sold < 0").selectExpr(
        "entry_id AS return_id", KEY, "posted_at", "product", "units_sold", "revenue"
    )
    return returns.join(matches, "return_id", "left")

"""Tests that replay delivers every row exactly once, in ordered batches of similar size."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ledger_audit.sources.tables import create_literal_table
from ledger_audit.streaming import replay


@pytest.fixture
def delivered(spark, tmp_path, monkeypatch):
    """Provide a function that replays values and returns each batch written to the inbox."""
    monkeypatch.setattr(replay, "scratch_path", lambda *_: str(tmp_path))

    def replay_values(
        values: list[int | None], num_batches: int
    ) -> list[list[int | None]]:
        df = create_literal_table(spark, [(value,) for value in values], "place long")
        batches, seen_files = [], set()
        for _ in replay.replay(df, "place", num_batches):
            new_files = set(tmp_path.glob("inbox/*/*.parquet")) - seen_files
            batches.append(
                [
                    n
                    for path in new_files
                    for n in pq.read_table(path)["place"].to_pylist()
                ]
            )
            seen_files |= new_files
        return batches

    return replay_values


@pytest.mark.parametrize("deliveries", [1, 2, 8, 13])
def test_batches_are_ordered_and_similar_in_size(delivered, deliveries):
    batches = delivered(list(range(1000)), deliveries)
    assert sorted(sum(batches, [])) == list(range(1000))
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))
    assert list(map(len, batches)) == pytest.approx(
        [1000 / deliveries] * deliveries, rel=0.25
    )


def test_ties_share_a_batch_and_nulls_sort_first(delivered):
    batches = delivered([None, *range(100), *[40] * 200], 9)
    assert sum(map(len, batches)) == 301
    assert None in batches[0]
    assert sum(40 in batch for batch in batches) == 1

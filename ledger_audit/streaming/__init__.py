"""Structured Streaming jobs for the posting, correction and upload feeds.

Each `start_*` function takes a stream and a directory for its output and checkpoint, and returns
the running query. Restarting with the same directory resumes from the checkpoint. By default a
query processes all available data and stops; pass `every="1 minute"` for a processing-time trigger.

None of the jobs uses a watermark. Duplicates and late data can arrive with unbounded delay, and a
watermark would silently drop such rows from the ledger.
"""

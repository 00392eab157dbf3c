"""Structured Streaming versions of the refresh and the enrichment.

Both use ``foreachBatch`` with the store as their state: the bar store's last date per ticker is
the refresh's high-water mark, and the security dimension's sector says whether a row still
needs a profile. Each micro-batch commits as one batch or version named after its batch id, so a
batch replayed after a failure is recognised and skipped, and the stream's checkpoint makes a
restart resume after the last committed batch.
"""

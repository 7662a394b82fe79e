"""Structured Streaming jobs: intake, aging, netting requests and invoice updates.

Every job keeps a streaming checkpoint, so a restart resumes where the last
committed micro-batch ended.  Writes happen in ``foreachBatch`` and are tied to
the batch id: each batch publishes at most one ledger version recording that
id, so a batch that Spark re-delivers after a failure finds its version and
adds nothing.
"""

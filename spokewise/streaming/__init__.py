"""Structured Streaming jobs that keep results current as data arrives.

Sales-line streams use Spark's stateful aggregations (complete output mode),
so totals and month rows update as late lines arrive; exact distinct counts
keep their de-duplication state in the state store. Delivery streams read
the landing table of CSV lines and handle each micro-batch with
``foreachBatch``: a ledger of file arrivals makes a file delivered twice
count once, and every output is written into a partition named by the
micro-batch id with dynamic partition overwrite, so a micro-batch replayed
after a failure rewrites its own partition instead of adding rows twice.
Progress lives in each stream's checkpoint folder: a stopped stream started
again resumes after the last committed micro-batch.
"""

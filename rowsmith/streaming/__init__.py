"""Structured Streaming jobs that keep tables up to date as input lands.

Each job reads a landing folder with ``readStream`` and a declared schema,
and applies every micro-batch with ``foreachBatch``.  Progress lives in the
stream's checkpoint folder, so a stopped job resumes where it left off.  The
applied rules are "latest wins" merges, so replaying a batch after a failure
gives the same table again.
"""

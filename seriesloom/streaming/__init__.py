"""Structured Streaming jobs that incrementally update stored tables as export files arrive.

Late rows are never dropped, so no job sets a watermark. Daily sums are kept in Spark's state store, while
the much larger set of seen members is kept in a stored table. Each micro-batch writes totals rather than
deltas, so replaying it after a restart neither loses nor double-counts rows.
"""

"""``DataFrame -> DataFrame`` operators that chain with ``DataFrame.transform``.

``keys`` lists the columns that identify a series; a null key is treated like any other key value.
``time_col`` defaults to the first date or timestamp column.

Operators on raw rows accept data of any size and skew. Operators that take a ``series`` expect one
row per key and period, as produced by ``summarise_by_time``. The length of such a series is bounded
by the number of calendar periods, regardless of the raw row count, so it is safe to sort or fit one
series within a single task. Step inference and padding of raw rows sort each key's distinct
timestamps, so pass timestamps truncated to a calendar grain rather than arbitrary instants.

Without keys, indexing, auditing, extending, padding, smoothing and correlation distribute the single series
across all tasks via a table in the session's shared folder. In that case these operators run eagerly, whereas
most operators are lazy.
"""

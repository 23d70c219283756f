"""Read-only reports. Each is a function that takes ``(spark, source)`` and returns a DataFrame.

``source`` is a warehouse location or any ``Store``. Reports on current rows also accept a ``Star``,
such as one backed by stored snapshots.
"""

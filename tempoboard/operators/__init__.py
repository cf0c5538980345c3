"""DataFrame-to-DataFrame transformations; none of them publishes any output.

``plays`` is always the union of the three score tables, tagged with ``rx`` (``GameTables.plays``),
and ``as_of`` is the reference time in epoch seconds.
"""

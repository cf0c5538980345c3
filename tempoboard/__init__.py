"""Spark jobs for an online rhythm game: leaderboards, account maintenance, feeds and analytics.

``operators`` and ``models`` contain DataFrame transformations. ``plans`` and ``streaming`` wrap
them in jobs that read a directory of tables and persist their results.
"""

__version__ = "0.1.0"

"""Product analytics for an online shop, implemented as PySpark jobs.

``operators`` computes metrics from DataFrames of users, orders and events. ``jobs`` and
``streaming`` keep stored tables up to date, ``models`` trains on them, and ``plans`` binds all of
these to a directory of source tables so that each can be run by name.
"""

__version__ = "0.1.0"

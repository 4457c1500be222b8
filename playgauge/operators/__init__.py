"""Analytics over a usage table, implemented as DataFrame-to-DataFrame transformations.

``date`` is part of every monthly key, so one call handles any number of months. String
comparisons always use exact matching.
"""

"""DataFrame-in, DataFrame-out operators of the case domain.

Operators take distinct tables (one row per key) unless they say otherwise,
and never collect rows to the driver.
"""

"""Reports implemented as DataFrame transformations.

Each subject area has a `queries` module that runs its reports against a data directory, and `.sql`
files that serve as independent reference implementations for the tests.
"""

"""Approximate reports that shuffle kilobyte-sized mergeable sketches instead of rows."""

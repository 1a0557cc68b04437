"""Ticket data sources, and sinks for result and intermediate tables."""

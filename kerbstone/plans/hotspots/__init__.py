"""Ticket hotspot reports by location and time."""

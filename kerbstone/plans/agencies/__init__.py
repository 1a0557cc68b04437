"""Issuing agency reports. All count clean tickets with a non-null agency and issue day."""

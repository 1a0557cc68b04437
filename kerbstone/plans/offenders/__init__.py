"""Offender analysis. An offender is identified by a usable plate (neither null nor BLANKPLATE)."""

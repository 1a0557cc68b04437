"""Generic DataFrame operators, independent of the ticket schema and parameterized by column.

All are designed for skewed data, where a single key may account for a third of the rows.
"""

"""Column expressions for parsing dirty ticket fields. They use only built-ins and never raise."""

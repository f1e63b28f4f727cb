"""Defaults shared across business domains."""

from datetime import date

# Jobs take the run date as an argument instead of reading the system clock, so reruns for any date
# are reproducible. This default is the date of the initial load; scheduled runs pass their own,
# and the CLI requires one.
DEFAULT_RUN_DATE = date(2022, 9, 6)

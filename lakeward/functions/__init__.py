"""Column expressions that parse strings into typed values and format typed values as strings.

All are built-in Spark expressions. Invalid input yields null and never raises, regardless of the
session's ANSI mode or time zone.
"""

"""Errors that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


class LakewardError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MappingError(LakewardError, ValueError):
    """A flow, table, column, pattern, formula or condition is unknown or invalid."""


class SliceError(LakewardError, ValueError):
    """The slice arguments do not identify a valid slice of the table for this operation."""


class FlowStopped(LakewardError):
    """A flow load aborted at ``table``. The tables in ``loaded`` are not rolled back."""

    def __init__(
        self,
        table: str,
        cause: Exception,
        loaded: Sequence[str],
        not_run: Sequence[str],
    ):
        super().__init__(f"loading {table} failed: {cause}")
        self.table = table
        self.loaded = tuple(loaded)
        self.not_run = tuple(not_run)


class SlicesFailed(LakewardError):
    """One or more independent slice loads failed. ``errors`` is keyed by slice id."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"slice {name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


class ChecksFailed(LakewardError):
    """At least one data quality check failed. ``report`` has a row for every check that ran."""

    def __init__(self, failed: Sequence[str], report: DataFrame):
        super().__init__(f"{len(failed)} check(s) failed: {'; '.join(failed)}")
        self.report = report

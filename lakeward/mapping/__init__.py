"""Declarative model of projects, flows, table mappings, column types and slices. Runs no jobs."""

from lakeward.mapping.definitions import Zones, define_table
from lakeward.mapping.project import Flow, Project
from lakeward.mapping.slices import Slice, SliceArguments
from lakeward.mapping.tables import (
    ColumnMapping,
    LakeTable,
    LoadOptions,
    RawTable,
    TableMapping,
)
from lakeward.mapping.types import ColumnType

__all__ = [
    "ColumnMapping",
    "ColumnType",
    "Flow",
    "LakeTable",
    "LoadOptions",
    "Project",
    "RawTable",
    "Slice",
    "SliceArguments",
    "TableMapping",
    "Zones",
    "define_table",
]

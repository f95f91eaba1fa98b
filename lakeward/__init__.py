"""Load raw delimited and JSON files into a typed, partitioned Parquet lake, slice by slice."""

from lakeward.errors import (
    ChecksFailed,
    FlowStopped,
    LakewardError,
    MappingError,
    SliceError,
    SlicesFailed,
)
from lakeward.ingestion import Ingestion
from lakeward.mapping import LoadOptions, Project, TableMapping, Zones, define_table
from lakeward.session import build_session

__version__ = "0.1.0"

__all__ = [
    "ChecksFailed",
    "FlowStopped",
    "Ingestion",
    "LakewardError",
    "LoadOptions",
    "MappingError",
    "Project",
    "SliceError",
    "SlicesFailed",
    "TableMapping",
    "Zones",
    "build_session",
    "define_table",
]

"""Projects and flows: named groups of table mappings that are loaded together."""

from __future__ import annotations

import json
import tomllib
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import combinations, product
from pathlib import Path

from lakeward.errors import MappingError, SliceError
from lakeward.mapping.definitions import (
    Definition,
    Zones,
    define_table,
    parse_flag,
    flow_table_name,
    reject_unknown_settings,
    target_name,
)
from lakeward.mapping.slices import CALENDAR_WIDTHS, SliceArguments
from lakeward.mapping.tables import TableMapping, folders_overlap


@dataclass(frozen=True)
class Flow:
    """Table mappings for one source system, in load order. Excluded tables are omitted."""

    name: str
    tables: tuple[TableMapping, ...]

    def __post_init__(self) -> None:
        for first, second in combinations(self.tables, 2):
            context = f"flow {self.name}: {first.name} and {second.name}"
            if folders_overlap(first.lake_location, second.lake_location):
                raise MappingError(f"{context} would overwrite each other's files")
            if first.raw.identifier == second.raw.identifier and not _has_same_source(
                first, second
            ):
                raise MappingError(
                    f"{context} describe the raw table {first.raw.name} differently"
                )
        for reader, writer in product(self.tables, repeat=2):
            if folders_overlap(reader.raw.location, writer.lake_location):
                raise MappingError(
                    f"{writer.name} would overwrite the raw files of {reader.name}"
                )

    def table(self, name: str) -> TableMapping:
        """Find a table by name, with or without the flow's prefix."""
        full_name = flow_table_name(self.name, name)
        for table in self.tables:
            if table.name == full_name:
                return table
        raise MappingError(f"flow {self.name} has no table {name!r}")

    def select(self, names: Iterable[str] | None = None) -> tuple[TableMapping, ...]:
        """Return the named tables in load order, or all tables if no names are given."""
        selected = {self.table(name).name for name in names or ()}
        return tuple(
            table for table in self.tables if not selected or table.name in selected
        )

    def arguments_for(
        self, table: TableMapping, arguments: SliceArguments | None
    ) -> SliceArguments:
        """Filter the flow's slice arguments to the partition columns of ``table``.

        Tables in a flow may be partitioned differently. Non-calendar names that no table uses are
        rejected, because ignoring a misspelled ``month`` would overwrite a whole year.
        """
        arguments = arguments or {}
        allowed = set(CALENDAR_WIDTHS).union(
            *(mapping.partitions for mapping in self.tables)
        )
        if unknown := sorted(set(arguments) - allowed):
            raise SliceError(
                f"no table of flow {self.name} is partitioned by {unknown}"
            )
        return {
            name: value for name, value in arguments.items() if name in table.partitions
        }


def _has_same_source(first: TableMapping, second: TableMapping) -> bool:
    return replace(first.raw, fields=()) == replace(second.raw, fields=())


@dataclass(frozen=True)
class Project:
    """Project configuration: zones, table definitions by flow, and default table settings.

    ``slice_digits`` gives the width to which an integer slice argument is zero-padded, for
    partitions other than year, month, day, hour and minute.
    """

    zones: Zones
    flows: Mapping[str, Sequence[Definition]]
    defaults: Definition = field(default_factory=dict)
    slice_digits: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_definition(cls, definition: Definition) -> Project:
        reject_unknown_settings(
            definition, [item.name for item in fields(cls)], "project"
        )
        zones = definition.get("zones", {})
        reject_unknown_settings(zones, [item.name for item in fields(Zones)], "zones")
        return cls(
            zones=Zones(**zones),
            flows={
                name.lower(): tables
                for name, tables in definition.get("flows", {}).items()
            },
            defaults=definition.get("defaults", {}),
            slice_digits=definition.get("slice_digits", {}),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Project:
        """Read a project from a TOML file, or from JSON if the name ends in ``.json``."""
        parse = json.loads if Path(path).suffix == ".json" else tomllib.loads
        try:
            definition = parse(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise MappingError(f"cannot read project file {path}: {error}") from error
        return cls.from_definition(definition)

    def flow(self, name: str) -> Flow:
        """Build and validate a flow's mappings. The name is case-insensitive."""
        name = name.lower()
        definitions = [{**self.defaults, **table} for table in self._definitions(name)]
        for table, count in Counter(
            target_name(name, table) for table in definitions
        ).items():
            if count > 1:
                raise MappingError(f"flow {name}: the target table {table} is repeated")
        included = (
            table for table in definitions if not parse_flag(table.get("exclude_table"))
        )
        return Flow(
            name, tuple(define_table(name, table, self.zones) for table in included)
        )

    def definition(self, flow: str, table: str) -> Definition:
        """Return a table's definition without applying defaults."""
        flow = flow.lower()
        for definition in self._definitions(flow):
            if target_name(flow, definition) == flow_table_name(flow, table):
                return definition
        raise MappingError(f"flow {flow} has no table {table!r}")

    def amend(self, flow: str, table: str, **settings: object) -> Project:
        """Return a copy of the project with the given settings overridden for one table."""
        old = self.definition(flow, table)
        tables = [
            {**old, **settings} if item is old else item
            for item in self._definitions(flow)
        ]
        return replace(self, flows={**self.flows, flow.lower(): tables})

    def pad(self, arguments: SliceArguments | None) -> SliceArguments:
        """Zero-pad integer slice arguments to the widths in ``slice_digits``."""
        return {
            name: (
                f"{value:0{self.slice_digits[name]}d}"
                if isinstance(value, int) and name in self.slice_digits
                else value
            )
            for name, value in (arguments or {}).items()
        }

    def _definitions(self, flow: str) -> Sequence[Definition]:
        if flow.lower() not in self.flows:
            raise MappingError(
                f"unknown flow {flow!r}; the project has {sorted(self.flows)}"
            )
        return self.flows[flow.lower()]

"""Additive schema evolution for lake tables, without rewriting existing data."""

from dataclasses import replace

from chatmere.sinks.lake import LakeTable, SchemaMismatchError, TableSpec


def evolve_schema(table: LakeTable, new_spec: TableSpec) -> LakeTable:
    """Add the columns of `new_spec` that the table lacks, and return the table with the new spec.

    Only the catalog changes; existing rows read the new columns as null. The operation is idempotent.
    """
    old_spec = table.spec
    if (
        new_spec.partition_by != old_spec.partition_by
        or not old_spec.columns.items() <= new_spec.columns.items()
    ):
        raise SchemaMismatchError(f"an upgrade of {table.name} can only add columns")
    if not table.exists():
        table.ensure()
    existing_columns = table.spark.table(table.name).columns
    if new_columns := {
        name: dtype
        for name, dtype in new_spec.columns.items()
        if name not in existing_columns
    }:
        table.add_columns(new_columns)
    return table.lake.table(replace(new_spec, name=old_spec.name)).ensure()

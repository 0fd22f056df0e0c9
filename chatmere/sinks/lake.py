"""Partitioned tables in Spark's catalog.

Plain Parquet tables have no transactions, so each table supports only one writer at a time. Crash
recovery is built on ordinary reads and writes: an interrupted append is retried by skipping rows
that were already written, and a rewrite is staged first so that it can be resumed later.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, when
from pyspark.sql.types import ArrayType

from chatmere import files
from chatmere.functions.fields import any_of
from chatmere.operators.dedup import deduplicate_by_key
from chatmere.operators.joins import null_safe_join
from chatmere.records import STRING, Columns, to_struct_type
from chatmere.scratch import Scratch, register_cleanup
from chatmere.session import cached, configure, create_isolated_session, scoped_settings
from chatmere.sinks.folders import (
    encode_partition_value,
    is_digest,
    is_too_long,
    decode_partition_value,
)
from chatmere.sinks.writing import (
    DEFAULT_FILE_BYTES,
    MIB,
    rebalance_for_write,
    get_write_settings,
)

DEFAULT_DATABASE = "raw_db"

# Snappy compression, with dictionary pages of up to 2 MiB and data pages of 64 KiB.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": 2 * MIB,
    "parquet.page.size": 64 * 1024,
}

# Partition columns with these suffixes hold dates formatted by the jobs and need no escaping.
TIME_PARTITION_SUFFIXES = ("_date", "_hour")
# Holds a row's original partition values when its directory name is a digest; null otherwise.
LONG_PARTITION_VALUES = "_long_partition_values"

# Number of hash buckets used for partition pruning in lookups.
PARTITION_HASHES = 2**18
# Maximum number of partitions listed in a single SQL statement.
PARTITIONS_PER_STATEMENT = 2000

# In a versioned table, this flag marks the row's key as deleted.
TOMBSTONE_COL = "removed"

# Marker files in a rewrite's staging directory: READY once fully staged, DONE once committed.
READY, DONE = "ready", "done"
# Compaction writes numbered directories under `<table>-compacted`. The latest one marked live is active.
COMPACTED, LIVE = "-compacted", "_live"

# Prevent a scan from splitting or combining files.
ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
# With the default open cost of 4 MiB per file, Spark would launch a task for every few small files.
MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "256k"}
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class SchemaMismatchError(ValueError):
    """Raised when a table, or a DataFrame being written to it, does not match the table spec."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning. `key` is enforced only by merges or by `newest_by`.

    Setting `newest_by` makes the table versioned: all versions are stored, and reads return the latest per key.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    file_bytes: int = DEFAULT_FILE_BYTES
    newest_by: tuple[str, ...] = ()

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Drop superseded versions and tombstones. The input must include all versions of its keys."""
        if not self.newest_by:
            return stored_df
        latest_df = deduplicate_by_key(
            stored_df, self.key, self.newest_by, "last"
        ).select(*stored_df.columns)
        return (
            latest_df.filter(~col(TOMBSTONE_COL))
            if TOMBSTONE_COL in self.columns
            else latest_df
        )


@dataclass(frozen=True)
class Lake:
    """A database of Parquet tables stored under `<root>/<database>/<table>`."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with a unique database name in the shared scratch directory."""
        database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}"
        lake = cls(spark, Scratch(spark, "lake").path(), database)
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        )
        return lake

    def table(self, spec: TableSpec) -> "LakeTable":
        """Return a handle to a table, which need not exist yet."""
        return LakeTable(self, spec)

    def path(self, name: str) -> str:
        """Return a path under the lake root, e.g. for topics or checkpoints."""
        return f"{self.root}/{name}"


class LakeTable:
    """A table in a lake. Call `ensure` before any write or lookup."""

    has_plain_files = True

    def __init__(self, lake: Lake, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.spark = configure(lake.spark)
        self._database = ".".join(f"`{part}`" for part in lake.database.split("."))
        self.name = f"{self._database}.`{spec.name}`"
        self._database_folder = files.qualify_path(self.spark, lake.path(lake.database))
        self._locate(f"{self._database_folder}/{spec.name}")

    def companion(self, spec: TableSpec) -> "LakeTable":
        """Return an auxiliary table prefixed with this table's name, so concurrent jobs never share one."""
        return self.lake.table(replace(spec, name=f"{self.spec.name}_{spec.name}"))

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def ensure(self) -> "LakeTable":
        """Create the table if missing, validate it against the spec, and complete interrupted rewrites."""
        if self.exists():
            self._check_entry()
        self._register()
        for staging_dir in self._unfinished_rewrites():
            self._finish_rewrite(staging_dir)
        self.spark.catalog.refreshTable(self.name)
        return self

    def holds_data(self) -> bool:
        """Return whether the table has data files. Checks the file system without running a Spark job."""
        return files.holds_data(self.spark, self.location)

    def read(self, *extra_cols: Column) -> DataFrame:
        """Read the current rows, with columns in spec order and partition values decoded.

        `extra_cols` are appended to the result and may reference the `_metadata` column.
        """
        return self.spec.current(self.read_stored(*extra_cols))

    def read_stored(self, *extra_cols: Column) -> DataFrame:
        """Like `read`, but include all versions. Partitions of an interrupted rewrite are read from staging."""
        if not self.exists() and self.holds_data():
            self._register()
        if pending_rewrites := self._unfinished_rewrites():
            self.spark.catalog.refreshTable(self.name)
        stored_df = self.spark.table(self.name)
        has_digest = any_of([*map(is_digest, self._escaped)])
        # Read the few digest-named partitions separately so that filters can still prune the rest.
        df = stored_df.filter(~has_digest).select(
            *self._values(digests=False), *extra_cols
        )
        if self._escaped:
            df = df.union(
                stored_df.filter(has_digest).select(*self._values(), *extra_cols)
            )
        for staging_dir in pending_rewrites:
            partitions_df = self._staged(
                self.spark, f"{staging_dir}/partitions", self.spec.partition_by
            )
            staged_df = self._staged(
                self.spark, f"{staging_dir}/rows", self.spec.columns
            ).select("*", *extra_cols)
            df = null_safe_join(
                df, partitions_df, self.spec.partition_by, "left_anti"
            ).union(staged_df)
        return df

    def read_near(
        self, lookup_df: DataFrame, *extra_cols: Column, span: str | None = None
    ) -> DataFrame:
        """Read a superset of the stored rows in the partitions of `lookup_df`, pruning nearly all others.

        If `span` names a column, also skip rows outside that column's min/max range in `lookup_df`.
        """
        partition_cols = self.spec.partition_by
        stored_df = self.spark.table(self.name)
        range_cols = [*partition_cols, span] if span else partition_cols
        partition_hash = (
            f"pmod(hash({', '.join(partition_cols) or 0}), {PARTITION_HASHES})"
        )
        min_max_exprs = [
            array(F.min(name), F.max(name)).cast(ArrayType(STRING))
            for name in range_cols
        ]
        encoded_df = lookup_df.select(*map(self._as_stored, range_cols))
        hashes, *ranges = encoded_df.agg(
            collect_set(expr(partition_hash)), *min_max_exprs
        ).first()
        for name, (min_value, max_value) in zip(range_cols, ranges):
            dtype = self.spec.columns[name]
            in_range = col(name).between(
                lit(min_value).cast(dtype), lit(max_value).cast(dtype)
            )
            stored_df = stored_df.filter(
                in_range if name == span else in_range | col(name).isNull()
            )
        pruned_df = stored_df.filter(
            f"{partition_hash} IN ({', '.join(map(str, hashes)) or -1})"
        )
        return pruned_df.select(*self._values(), *extra_cols)

    def read_matching(
        self, lookup_df: DataFrame, join_keys: Sequence[str], span: str | None = None
    ) -> DataFrame:
        """Return the rows from `read_near` that match `lookup_df` on `join_keys`.

        If `lookup_df` is small, Spark broadcasts it and filters the stored rows without a shuffle.
        """
        return null_safe_join(
            self.read_near(lookup_df, span=span), lookup_df, join_keys, "left_semi"
        )

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the stored rows of exactly the given partitions."""
        return self.read_matching(partitions_df, self.spec.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must have exactly the table's columns."""
        self._insert(
            rebalance_for_write(self._checked(df), self.spec.partition_by),
            overwrite=False,
        )

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], span: str | None = None
    ) -> None:
        """Idempotently append the rows that match no stored row on `key_cols`.

        Rows with the same key must belong to the same partition and have the same `span` value.
        """
        if not self.holds_data():
            self.append(df)
            return
        with cached(df):
            self.append(
                null_safe_join(
                    df, self.read_matching(df, key_cols, span), key_cols, "left_anti"
                )
            )

    def append_again(self, df: DataFrame, span: str | None = None) -> None:
        """Retry a possibly partial append of the same `df`, writing only missing rows and preserving duplicates."""
        if self.holds_data():
            df = self._checked(df).exceptAll(self.read_near(df, span=span))
        self.append(df)

    def rewrite_partitions(
        self, partitions_df: DataFrame, df: DataFrame, *, may_empty: bool = True
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all other files untouched.

        The rows are staged next to the table first; a failure during staging changes nothing. Once staged,
        `read` returns the new rows, and the next `ensure` completes the rewrite if this run fails.
        Partitions left empty are dropped. Pass `may_empty=False` to skip that check if none can be empty.
        """
        df = rebalance_for_write(self._checked(df), self.spec.partition_by)
        staging = Scratch(self.spark, "staged", parent=self.staging_folder)
        try:
            with scoped_settings(
                df.sparkSession, get_write_settings(self.spec.file_bytes)
            ):
                df.write.parquet(staging.path("rows"))
            partitions_df.select(*self.spec.partition_by).write.parquet(
                staging.path("partitions")
            )
        except Exception:
            staging.remove()
            raise
        files.touch(self.spark, staging.path(READY))
        self._finish_rewrite(staging.path(), may_empty=may_empty)
        # Delete the marker first so that a partially deleted directory never looks like a pending rewrite.
        staging.remove(READY)
        staging.remove()

    def drop_partitions(self, partitions_df: DataFrame) -> None:
        """Drop partitions and their data, identified by all partition columns or a prefix of them.

        Full partition specs are dropped in batches. Each partial spec needs its own statement.
        """
        session = create_isolated_session(self.spark)
        session.conf.set(OVERWRITE_MODE, "static")
        partition_rows = partitions_df.select(
            *map(self._as_stored, partitions_df.columns)
        ).toLocalIterator()
        while batch := [
            row.asDict() for row in islice(partition_rows, PARTITIONS_PER_STATEMENT)
        ]:
            clauses = [
                f"PARTITION ({', '.join(sql_assignments(partition_spec))})"
                for partition_spec in batch
            ]
            if len(partitions_df.columns) == len(self.spec.partition_by):
                self._empty_together(session, clauses)
            else:
                for partition_spec in batch:
                    self._empty(session, partition_spec)
            session.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")
        self.spark.catalog.refreshTable(self.name)

    def switch_to(self, df: DataFrame, verify: Callable[[DataFrame], None]) -> None:
        """Write `df` to a new directory without repartitioning, then point the table at it.

        `verify` receives the rows read back from the new files, before a marker makes them live in every
        catalog. The old files are left untouched and remain available through `copies`.
        """
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise SchemaMismatchError(
                f"the catalog owns the files of {self.name}, so it cannot switch to others"
            )
        generations = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in self._compacted_folders()
        ]
        output_dir = Scratch(
            self.spark,
            f"{max(generations, default=0) + 1:06d}",
            parent=self._home + COMPACTED,
        )
        with TableCopy(self, output_dir.path()) as new_table:
            try:
                new_table._insert(self._checked(df), overwrite=False)
                verify(new_table.read_stored())
            except Exception:
                output_dir.remove()
                raise
            files.touch(self.spark, output_dir.path(LIVE))
            self._locate(self._home)
            self._unregister()
            self.spark.sql(f"ALTER TABLE {new_table.name} RENAME TO {self.name}")

    def copies(self) -> list["TableCopy"]:
        """Return the inactive table copies left by completed or interrupted `switch_to` calls."""
        inactive_paths = [
            path
            for path in (self._home, *self._compacted_folders())
            if path != self.location
        ]
        return [
            TableCopy(self, path)
            for path in inactive_paths
            if files.holds_data(self.spark, path)
        ]

    def read_leftovers(self) -> DataFrame:
        """Read the rows left in `staging_folder` by interrupted rewrites."""
        if not files.holds_data(self.spark, self.staging_folder):
            return self.read_stored().limit(0)
        reader = self.spark.read.schema(to_struct_type(self.spec.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.staging_folder).filter(
            col("_metadata.file_path").rlike("/rows/[^/]*$")
        )

    def add_columns(self, columns: Columns) -> None:
        """Add columns as a metadata-only change. They are null for existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({to_struct_type(columns).toDDL()})"
        )

    def create_statement(self) -> str:
        """Return the table's `CREATE TABLE` statement."""
        partitioning = ", ".join(self.spec.partition_by)
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_struct_type(self._stored_columns).toDDL()})"
            f" {self._storage_clause()}"
            + (f" PARTITIONED BY ({partitioning})" if partitioning else "")
        )

    def _storage_clause(self) -> str:
        return (
            f"USING parquet OPTIONS ({sql_properties(PARQUET_OPTIONS)})"
            f" TBLPROPERTIES ({sql_properties({'declared_key': ','.join(self.spec.key)})})"
            f" LOCATION {sql_literal(self.location)}"
        )

    def _locate(self, base_path: str) -> None:
        """Resolve the table's active location from its original directory, `base_path`."""
        self._home, self.staging_folder = base_path, f"{base_path}-rewrites"
        live_paths = [
            path
            for path in self._compacted_folders()
            if files.is_file(self.spark, f"{path}/{LIVE}")
        ]
        self.location = live_paths[-1] if live_paths else base_path

    def _compacted_folders(self) -> list[str]:
        parent = self._home + COMPACTED
        return [
            f"{parent}/{name}" for name in files.list_visible_names(self.spark, parent)
        ]

    def _register(self) -> None:
        if not self.exists():
            self._locate(self._home)
            self._create()
        self._register_partitions()

    def _unregister(self) -> None:
        """Drop the catalog entry. The table is external, so its data files are preserved."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _create(self) -> None:
        if self.holds_data():
            file_cols = self.spark.read.parquet(self.location).columns
            if unexpected_cols := [
                name for name in file_cols if name not in self._stored_columns
            ]:
                raise SchemaMismatchError(
                    f"the files in {self.location} also hold {unexpected_cols}"
                )
        files.make_directory(self.spark, self.location)
        database_location = sql_literal(self._database_folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {database_location}"
        )
        self.spark.sql(self.create_statement())

    def _register_partitions(self) -> None:
        """Recover partitions that may be unregistered after a crash or in a new catalog."""
        if self.spec.partition_by and self.holds_data():
            with scoped_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(self.name)

    def _check_entry(self) -> None:
        """Validate the catalog entry's schema and partitioning, and drop it if its location is stale."""
        table_df = self.spark.table(self.name)
        self._checked(table_df.drop(LONG_PARTITION_VALUES))
        # DESCRIBE lists all columns, then the partition columns again, then the table details.
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        details = {
            row.col_name: row.data_type
            for row in describe_rows[len(table_df.columns) :]
        }
        partition_cols = tuple(name for name in details if name in self.spec.columns)
        if partition_cols != self.spec.partition_by:
            raise SchemaMismatchError(
                f"{self.name} is partitioned by {partition_cols}, not {self.spec.partition_by}"
            )
        catalog_location = unquote(details["Location"]).rstrip("/")
        parent = catalog_location.rpartition("/")[0]
        self._locate(
            parent.removesuffix(COMPACTED)
            if parent.endswith(COMPACTED)
            else catalog_location
        )
        if self.location != catalog_location:
            self._unregister()
        elif self._escaped and LONG_PARTITION_VALUES not in table_df.columns:
            self.add_columns(
                {LONG_PARTITION_VALUES: self._stored_columns[LONG_PARTITION_VALUES]}
            )

    def _checked(self, df: DataFrame) -> DataFrame:
        expected = {
            (name, dtype.simpleString()) for name, dtype in self.spec.columns.items()
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise SchemaMismatchError(
                f"columns do not match the layout of {self.name}:"
                f" missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return df.select(*self.spec.columns)

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        session = df.sparkSession
        aligned_df = df.select(*map(self._as_stored, session.table(self.name).columns))
        with scoped_settings(session, get_write_settings(self.spec.file_bytes)):
            aligned_df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _empty(
        self, session: SparkSession, partition_prefix: Mapping[str, object]
    ) -> None:
        """Truncate all partitions matching `partition_prefix` by overwriting them with an empty result."""
        nulls = ", ".join(
            "NULL" for name in self._stored_columns if name not in partition_prefix
        )
        dynamic_cols = [
            name for name in self.spec.partition_by if name not in partition_prefix
        ]
        partition_sql = ", ".join([*sql_assignments(partition_prefix), *dynamic_cols])
        session.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_sql}) SELECT {nulls} WHERE false"
        )

    def _empty_together(self, session: SparkSession, clauses: Sequence[str]) -> None:
        """Truncate partitions via a temporary table containing only them, since an overwrite cannot list several."""
        temp_table = TableCopy(self, self.location)
        with Scratch(self.spark, "emptied", parent=self.staging_folder) as temp_dir:
            files.make_directory(self.spark, temp_dir.path())
            session.sql(temp_table.create_statement())
            try:
                session.sql(
                    f"ALTER TABLE {temp_table.name} ADD IF NOT EXISTS {' '.join(clauses)}"
                )
                # An overwrite also clears its target's root directory, so point that away from the real table.
                session.sql(
                    f"ALTER TABLE {temp_table.name} SET LOCATION {sql_literal(temp_dir.path())}"
                )
                temp_table._empty(session, {})
            finally:
                temp_table._unregister()

    def _unfinished_rewrites(self) -> list[str]:
        parent = self.staging_folder
        staging_dirs = [
            f"{parent}/{name}" for name in files.list_visible_names(self.spark, parent)
        ]
        return [
            d
            for d in staging_dirs
            if {READY, DONE} & {*files.list_visible_names(self.spark, d)} == {READY}
        ]

    def _finish_rewrite(self, staging_dir: str, *, may_empty: bool = True) -> None:
        # The overwrite mode determines what is deleted, so no other thread may share this session.
        session = create_isolated_session(self.spark)
        staged_df = self._staged(session, f"{staging_dir}/rows", self.spec.columns)
        with scoped_settings(session, {**ONE_TASK_PER_FILE, OVERWRITE_MODE: "dynamic"}):
            self._insert(staged_df, overwrite=True)
        if may_empty:
            partitions_df = self._staged(
                session, f"{staging_dir}/partitions", self.spec.partition_by
            )
            non_empty_df = staged_df.select(*self.spec.partition_by).distinct()
            self.drop_partitions(
                null_safe_join(
                    partitions_df, non_empty_df, self.spec.partition_by, "left_anti"
                )
            )
        files.touch(self.spark, f"{staging_dir}/{DONE}")

    def _staged(
        self, session: SparkSession, path: str, column_names: Sequence[str]
    ) -> DataFrame:
        schema = to_struct_type(
            {name: self.spec.columns[name] for name in column_names}
        )
        return session.read.schema(schema).parquet(path)

    @property
    def _escaped(self) -> list[str]:
        """The partition columns that need escaping because they may contain arbitrary text."""
        string_cols = [
            name for name in self.spec.partition_by if self.spec.columns[name] == STRING
        ]
        return [
            name for name in string_cols if not name.endswith(TIME_PARTITION_SUFFIXES)
        ]

    @property
    def _stored_columns(self) -> Columns:
        return self.spec.columns | (
            {LONG_PARTITION_VALUES: ArrayType(STRING)} if self._escaped else {}
        )

    def _as_stored(self, name: str) -> Column:
        if name == LONG_PARTITION_VALUES:
            return when(
                any_of([*map(is_too_long, self._escaped)]), array(*self._escaped)
            ).alias(name)
        return (
            encode_partition_value(name).alias(name)
            if name in self._escaped
            else col(name)
        )

    def _values(self, digests: bool = True) -> list[Column | str]:
        """Return the table's columns with partition values decoded. With `digests`, also restore hashed values."""
        decoded_cols = {}
        for index, name in enumerate(self._escaped):
            value = decode_partition_value(name)
            decoded_cols[name] = (
                when(is_digest(name), col(LONG_PARTITION_VALUES)[index]).otherwise(
                    value
                )
                if digests
                else value
            )
        return [
            decoded_cols[name].alias(name) if name in decoded_cols else name
            for name in self.spec.columns
        ]


class TableCopy(LakeTable):
    """A directory with another table's layout, registered as a separate table inside a `with` block."""

    def __init__(self, original: LakeTable, location: str):
        super().__init__(
            original.lake,
            replace(original.spec, name=f"{original.spec.name}_{uuid.uuid4().hex}"),
        )
        self._home = self.location = location
        self.staging_folder = (
            f"{original.staging_folder}/of-{location.rpartition('/')[2]}"
        )

    def __enter__(self) -> LakeTable:
        return self.ensure()

    def __exit__(self, *_exc_info) -> None:
        self._unregister()

    def _locate(self, base_path: str) -> None:
        """Do nothing, since a copy's location is fixed."""


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL literal, for statements that cannot be parameterized."""
    if value is None:
        return "NULL"
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_assignments(values: Mapping[str, object]) -> list[str]:
    """Format `column = value` pairs for a `PARTITION` clause."""
    return [f"{name} = {sql_literal(value)}" for name, value in values.items()]


def sql_properties(properties: Mapping[str, object]) -> str:
    """Format key-value pairs for an `OPTIONS` or `TBLPROPERTIES` clause."""
    return ", ".join(
        f"{sql_literal(name)} = {sql_literal(value)}"
        for name, value in properties.items()
    )

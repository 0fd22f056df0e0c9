"""Lake tables backed by an Apache Iceberg catalog. Requires the Iceberg Spark runtime."""

from pyspark.sql import DataFrame

from chatmere.sinks.lake import (
    PARQUET_OPTIONS,
    Lake,
    LakeTable,
    TableSpec,
    sql_properties,
)

MAX_METADATA_VERSIONS = 10


class IcebergLake(Lake):
    """A lake whose `database` is `<catalog>.<namespace>`. `root` only holds staged rewrites."""

    def table(self, spec: TableSpec) -> "IcebergTable":
        """Return a handle to a table, which may not exist yet."""
        return IcebergTable(self, spec)


class IcebergTable(LakeTable):
    """A lake table without partition registration or escaping: Iceberg tracks partitions and distinguishes '' from null."""

    has_plain_files = False

    def holds_data(self) -> bool:
        """Return whether the table exists and is non-empty."""
        return self.exists() and not self.spark.table(self.name).isEmpty()

    def drop_partitions(self, partitions: DataFrame) -> None:
        """Delete the rows of matching partitions in one commit. A subset of the partition columns may be given."""
        join_condition = " AND ".join(
            f"stored.{name} <=> doomed.{name}" for name in partitions.columns
        )
        predicate = f"EXISTS (SELECT 1 FROM {{doomed}} doomed WHERE {join_condition})"
        partitions.sparkSession.sql(
            f"DELETE FROM {self.name} stored WHERE {predicate}", doomed=partitions
        )

    def copies(self) -> list:
        """Return an empty list: old files belong to snapshots, which Iceberg's own procedures expire."""
        return []

    def _storage_clause(self) -> str:
        properties = {
            "format-version": 2,
            "declared_key": ",".join(self.spec.key),
            "write.distribution-mode": "hash",
            "write.target-file-size-bytes": self.spec.file_bytes,
            "write.parquet.compression-codec": PARQUET_OPTIONS["compression"],
            "write.parquet.page-size-bytes": PARQUET_OPTIONS["parquet.page.size"],
            "write.parquet.dict-size-bytes": PARQUET_OPTIONS[
                "parquet.dictionary.page.size"
            ],
            "write.metadata.delete-after-commit.enabled": "true",
            "write.metadata.previous-versions-max": MAX_METADATA_VERSIONS,
        }
        return f"USING iceberg TBLPROPERTIES ({sql_properties(properties)})"

    def _create(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._database}")
        self.spark.sql(self.create_statement())

    def _register_partitions(self) -> None:
        """No-op: Iceberg records partitions in every commit."""

    def _locate(self, location: str) -> None:
        self._home = self.location = location
        self.staging_folder = f"{self._database_folder}/{self.spec.name}-rewrites"

    @property
    def _escaped(self) -> list[str]:
        return []

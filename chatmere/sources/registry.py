"""Schema registry backed by a table of (schema_id, subject, schema_version, schema_json)."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from chatmere.avro.schema import AvroType, parse_schema

SUBJECT_SUFFIX = "-value"

# Schemas are embedded in the query plan, so their count is limited at load time.
MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class SchemaVersion:
    """A registered schema version for a subject."""

    schema_id: int
    subject: str
    version: int
    schema_json: str

    @cached_property
    def schema(self) -> AvroType:
        """The Avro schema, parsed lazily so that invalid schemas in unused subjects cannot fail a job."""
        return parse_schema(self.schema_json)


@dataclass(frozen=True)
class SchemaRegistry:
    """A registry snapshot. A topic's subject is `<topic>-value` unless overridden in `subjects`."""

    entries: tuple[SchemaVersion, ...]
    subjects: Mapping[str, str] = field(default_factory=dict)
    read_table: Callable[[], DataFrame] | None = None

    @classmethod
    def load(cls, schemas_df: DataFrame) -> "SchemaRegistry":
        """Load all schema versions for all subjects."""
        entries_df = schemas_df.select(
            "schema_id", "subject", "schema_version", "schema_json"
        )
        rows = entries_df.take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(
                f"over {MAX_SCHEMAS} schemas: pass only the subjects the job needs"
            )
        return cls(tuple(SchemaVersion(*row) for row in sorted(rows)))

    @classmethod
    def following(cls, read_table: Callable[[], DataFrame]) -> "SchemaRegistry":
        """Load a registry that can be refreshed from its source table with `reloaded`."""
        return cls((), read_table=read_table).reloaded()

    def reloaded(self) -> "SchemaRegistry":
        """Return a fresh snapshot, or this registry if `read_table` is not set."""
        return (
            replace(self, entries=self.load(self.read_table()).entries)
            if self.read_table
            else self
        )

    def with_subjects(self, subjects: Mapping[str, str]) -> "SchemaRegistry":
        """Return a copy with the given topic-to-subject overrides applied."""
        return replace(self, subjects={**self.subjects, **subjects})

    def subject(self, topic: str) -> str:
        """Return the subject name for a topic's value schema."""
        return self.subjects.get(topic, topic + SUBJECT_SUFFIX)

    @property
    def topics(self) -> list[str]:
        """The topics that have a registered value schema."""
        registered_subjects = {entry.subject for entry in self.entries}
        candidates = {
            subject.removesuffix(SUBJECT_SUFFIX) for subject in registered_subjects
        } | self.subjects.keys()
        return sorted(
            topic for topic in candidates if self.subject(topic) in registered_subjects
        )

    def versions(self, *topics: str) -> list[SchemaVersion]:
        """Return all registered writer schema versions for the given topics."""
        subjects = set(map(self.subject, topics))
        return [entry for entry in self.entries if entry.subject in subjects]

    def latest(self, topic: str) -> SchemaVersion:
        """Return the topic's highest schema version, which may not have the highest schema ID."""
        versions = self.versions(topic)
        if not versions:
            raise LookupError(
                f"no schema is registered for subject {self.subject(topic)}"
            )
        return max(versions, key=lambda entry: entry.version)

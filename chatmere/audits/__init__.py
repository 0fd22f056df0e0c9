"""Data quality audits for topics, schemas, records and loads."""

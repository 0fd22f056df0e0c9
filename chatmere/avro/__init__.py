"""Support for the Avro subset used by the topics: schemas, a batch decoder and encoding expressions."""

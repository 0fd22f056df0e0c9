"""Partitioned lake tables and their append and overwrite operations."""

"""strata: a PySpark engine for layered ingestion.

CSV exports land in an object-store bucket. strata loads them into an append-only
RAW layer (schema inference, evolution, lineage columns, quarantine of bad
records), flattens JSON into typed columns and upserts one row per key into a
STAGING layer, and publishes filtered CURATED tables and views. Everything is
expressed as Spark DataFrame plans; the driver only handles paths, headers,
schemas and small commit markers.
"""

from strata.spec import DatasetSpec, FlattenField, Subset

__all__ = ["DatasetSpec", "FlattenField", "Subset"]

"""Ingest, warehouse and analyse the events of a music-streaming service with PySpark.

Events pass through three layers: raw JSON *messages* on broker topics, typed rows in the
date-partitioned *staging* layer, and conformed rows in the warehouse's *core* tables, on which the
*marts* are defined.
"""

__version__ = "0.1.0"

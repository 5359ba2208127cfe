"""Readers, loaders and sinks: table readers with declared schemas, the flow
and feature CSV formats, the monitor's tab-separated logs, capture files,
day-partitioned ingestion tables and the notice table."""

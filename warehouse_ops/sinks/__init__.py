"""Sinks and table upkeep: create-only and replacing writes, named tables, audit rows,
evenly sized files and compaction."""

"""Table sources and sinks: named extract tables, typed raw loads, lookups."""

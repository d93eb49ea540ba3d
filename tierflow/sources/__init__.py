"""Sources and sinks: raw tables, delivered extract files, CSV files and the warehouse's catalog tables."""

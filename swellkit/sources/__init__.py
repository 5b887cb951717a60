"""Sources and sinks: reading stored tables and raw files, writing results."""

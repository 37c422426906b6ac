"""Data sources and sinks: input tables, landing files, layered lake tables and the serving database."""

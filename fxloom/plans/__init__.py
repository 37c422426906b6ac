"""Jobs that compose operators into pipeline steps for reading and writing lake tables."""

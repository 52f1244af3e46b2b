"""Column functions: keys, labels, durations, JSON and Avro encoding, and
the Python slow path."""

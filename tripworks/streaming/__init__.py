"""Ride-message transforms, stream sources and exactly-once sinks, and topic
publishing."""

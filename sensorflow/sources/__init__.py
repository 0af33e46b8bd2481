"""Readers for the topic, the sensor registry, exported readings and landing files."""

"""Batch and streaming analytics on Spark for ride, sensor, payment, text and person-file topics."""

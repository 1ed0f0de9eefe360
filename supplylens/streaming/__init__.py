"""Structured Streaming versions of the revenue, shipment and freight jobs."""

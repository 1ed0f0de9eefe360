"""Reusable relational steps: sales lines, pricing, facts, BOM explosion, numbering, quantiles."""

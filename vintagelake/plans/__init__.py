"""Lakehouse jobs, from ingestion through bronze, silver and gold to the serving layer.

Functions here take DataFrames, plus a ``Lake`` if they write output. Only ``lakehouse.run``
reads input tables directly.
"""

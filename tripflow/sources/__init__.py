"""Scans and sinks: raw trip feeds, layer tables and keyed CSV files."""

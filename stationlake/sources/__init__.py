"""Readers and writers for the input tables, the raw and clean zones, and the warehouse."""

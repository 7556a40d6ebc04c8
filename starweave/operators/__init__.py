"""Relational helpers, OLAP groupings, load modes and quality checks."""

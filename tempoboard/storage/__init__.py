"""Parquet storage on any Hadoop file system: table specs, atomic commits and scratch space."""

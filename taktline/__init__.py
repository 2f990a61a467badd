"""Spark ETL for public transport timetables: load delivered files into a warehouse and export GTFS."""

__version__ = "0.1.0"

"""Spark MLlib models that impute missing timetable values."""

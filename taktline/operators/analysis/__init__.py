"""Service analysis and data quality checks for the stored timetable."""

"""Convert staging tables to the timetable model, using natural keys.

Every staging table has a ``datasource`` column. It is the prefix of all keys and part of every
join key, so one job can convert any number of deliveries while keeping their rows separate.
"""

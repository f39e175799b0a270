"""sensorflow: keyed sensor-reading analytics on Spark DataFrames, SQL and Structured Streaming.

Readings are rows of ``(seq, id, ts, temp)``: ``seq`` is arrival order, ``id`` the sensor key,
``ts`` event time in epoch seconds and ``temp`` the temperature. Operators are plain functions from
DataFrame to DataFrame; ``sensorflow.plans`` holds the named jobs built from them.
"""

__version__ = "0.1.0"

"""tripflow: a Spark-native batch and streaming pipeline for ride-service trip records.

Raw monthly trip files of four services land in Bronze, are conformed and cleaned into one
Silver trip table, and are aggregated into Gold tables of daily revenue and hourly demand per
pickup zone, from which reports are served. Every step is a DataFrame transformation, so the
same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"

"""Jobs over stored layers, and the named queries that run them from a folder of raw tables.

Each query function takes a session and the folder holding the raw tables
(``{service}_trips.parquet`` and ``customer_orders.parquet``) and returns a DataFrame. Queries that
write read their result back from the stored table, so the result shows what was written.
"""

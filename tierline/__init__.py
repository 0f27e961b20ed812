"""Layered, incremental table processing on Spark.

Landing folders of files are loaded in batch or streamed into bronze
tables with file lineage and load time, cleansed into silver (junk columns
dropped, names lower-cased, personal columns hashed), merged into gold
tables holding the latest row per key, and summarised. A seeded generator
produces repeatable test feeds on the executors.
"""

"""swellkit: ocean-wave analytics on Spark.

Cleans buoy, storm and earthquake feeds into a star schema, scores and ranks
coastal stations, answers seasonal and trend queries, ingests live readings with
Structured Streaming, forecasts monthly wave height with MLlib and retrieves text
passages by nearest-neighbour search, all as DataFrame jobs.
"""

"""hearth: regional housing analytics on Spark.

Turns nested province documents into flat silver and cleaned gold tables,
widens gold into a model frame, trains boosted-tree price models, writes
province reports, serves pages and searches over the results, and keeps
landing and ingestion jobs for raw files and streams.
"""

__version__ = "0.1.0"

"""ludex: recommendation analytics for a game store as PySpark DataFrame jobs.

``ludex.plans`` holds the jobs (each takes a session and the folder of the
source tables and returns a DataFrame), ``ludex.operators`` the reusable
DataFrame -> DataFrame steps they are built from, ``ludex.functions`` column
expressions, ``ludex.sources`` readers and sinks, and ``ludex.streaming`` the
Structured Streaming jobs.
"""

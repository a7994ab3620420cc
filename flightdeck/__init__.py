"""Flight-operations reporting and analytics on Apache Spark.

Loads flight, airline and airport data into typed tables and answers the
reports over them with the DataFrame API, so that Catalyst plans every query
and the work scales out with the cluster."""

__version__ = "0.1.0"

"""Load, validate and analyse basketball league data with Apache Spark."""

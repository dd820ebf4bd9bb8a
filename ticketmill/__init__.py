"""Service-request analytics on Apache Spark: extraction, bronze/silver/gold layers, streaming, reports and models."""

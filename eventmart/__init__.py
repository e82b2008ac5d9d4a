"""eventmart: a Spark-native warehouse for user-activity events.

Raw batches of JSON event records are validated and staged as Parquet,
modelled as a star schema (event facts plus user dimensions), published to
the Spark catalog and reported on. Every step is a DataFrame-to-DataFrame
function built from Spark's own expressions, so Catalyst plans the work and
it runs unchanged from a laptop to a large cluster.
"""

__all__ = ["session", "schemas"]

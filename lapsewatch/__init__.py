"""lapsewatch: dealer churn analytics on Spark.

Raw sales, field-force, loyalty, service, claims, credit and master exports of a
distribution network go in; typed tables, per-dealer features, churn labels,
feature screens, tree models and a ranked, explained call list come out.  Every
heavy step is a DataFrame plan (aggregations, windows, joins) that Catalyst
optimises and Spark distributes; Python on the driver only plans columns.
"""

__all__ = ["session"]

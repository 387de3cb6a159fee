"""termsight: term-deposit campaign analytics on Apache Spark.

Profiles bank phone-campaign contact tables, engineers model features,
trains and compares classifiers with MLlib, and scores new records in batch
or as a stream.  Every job is a DataFrame plan: the heavy work runs on the
cluster, and only bounded summaries (vocabularies, moments, bucket counts,
model coefficients) ever reach the Spark driver.
"""

__version__ = "0.1.0"

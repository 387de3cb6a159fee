import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from termsight.sources import tables
from termsight.streaming import contacts


def _land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_contact_stream_restarts_without_loss_or_doubles(spark, tiny_dir):
    raw = tables.contacts(spark, tiny_dir)
    schema = raw.schema
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    # Four arrival batches in loaded_at order (a small test table, so one ordered window is fine).
    ordered = raw.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at", "contact_id")))
    parts = [ordered.where(F.col("_part") == i).drop("_part") for i in range(1, 5)]
    _land(parts[0], landing, "b0")
    _land(parts[1], landing, "b1")
    q = contacts.start_contact_ingest(spark, landing + "/*", sink, ckpt, schema, files_per_trigger=1)
    q.awaitTermination()
    _land(parts[2], landing, "b2")
    _land(parts[3], landing, "b3")
    # Deliver one batch's rows again, as a repeated delivery.
    _land(parts[1], landing, "b4")
    q = contacts.start_contact_ingest(spark, landing + "/*", sink, ckpt, schema, files_per_trigger=1)
    q.awaitTermination()
    out = spark.read.schema(schema).parquet(sink)
    assert out.count() == out.select("contact_id").distinct().count()
    assert out.count() == raw.select("contact_id").distinct().count()
    assert out.exceptAll(raw.distinct()).count() == 0


def test_stream_job_matches_reference_sql(spark, odd_dir):
    from termsight.plans import streams
    from tests.oracle import assert_matches
    assert_matches(streams.contact_stream_ingest(spark, odd_dir), odd_dir, "contact_stream_ingest")

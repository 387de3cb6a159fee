"""Scoring requests as a stream, with the saved model loaded once.

Requests are de-duplicated by request_id in streaming state, then each
micro-batch is parsed, written, scored and written with ``foreachBatch``.  A batch
writes its parsed requests and predictions under folders named by its batch id,
replacing whatever an earlier attempt of the same batch left, so a batch
replayed after a restart leaves exactly one copy of its rows.  There is no
watermark: a request older than ones already seen is still scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsight.plans.scoring import score_records
from termsight.session import write_and_read
from termsight.sources import model_store, scoring_json
from termsight.streaming.contacts import stream_path, stream_reader


def start_request_scoring(spark: SparkSession, source: str, bundle: model_store.ModelBundle, out_dir: str,
                          checkpoint: str, schema, files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start scoring the request files under ``source``; outputs go to ``out_dir``."""
    requests = stream_reader(spark, source, schema, files_per_trigger).parquet(stream_path(source)).dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = write_and_read(scoring_json.parse_requests(batch), f"{out_dir}/requests/batch_id={batch_id}", partition_by=["status"])
        score_records(bundle, scoring_json.split_requests(parsed).accepted).write.mode("overwrite").parquet(
            f"{out_dir}/predictions/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/predictions").select("request_id", "prediction", "result")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return scoring_json.split_requests(spark.read.parquet(f"{out_dir}/requests")).rejected

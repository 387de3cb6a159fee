"""Drop lines that many documents share, against levelled sorted runs of line hashes.

The runs are a log-structured set of all lines seen so far.  Every batch of
documents is joined with them, which parts its lines into new and known ones:
the new lines become a small sorted run at level 0, and what the batch adds to
known lines is kept beside the runs.  A level that has collected ``fan_in`` runs
is merged into one run of the next level, so a line is rewritten only a
logarithmic number of times however many batches arrive.  The runs can be opened
again from their folder when the next delivery comes.

Lines are judged after the last batch: any later batch can still make a line
common or hold the last document that keeps it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsight.llm.arrow_columns import append_columns, texts_of
from termsight.session import read_stored, ship_package, storage_root, write_and_read

LINE_SPACE = " \t\n\x0b\x0c\r"
RUN_COLUMNS = ("line_hash", "n_docs", "last_doc")
#: The level under which additions to known lines are listed.
KNOWN = -1


def line_hash(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line's key, or None if the key has fewer than ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, ``A`` to ``Z`` lower-cased.
    """
    key = line.strip(LINE_SPACE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


class LineRuns:
    """Levelled sorted runs of ``(line_hash, n_docs, last_doc)`` in one folder, reopened if the folder has some.

    ``n_docs`` counts the documents of a batch that hold a line and ``last_doc``
    is the largest of their ids.  A document belongs to one batch.  A batch
    counts once its state is written; one that was interrupted can be added again.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[DataFrame]] = []
        self.known: list[DataFrame] = []
        self.state: list[tuple[int, str]] = []
        self.batches = 0
        stored = read_stored(spark, f"{folder}/state")
        if stored is not None:
            self.batches = stored.agg(F.max("batch")).first()[0]
            for level, path in sorted(tuple(r) for r in stored.where(F.col("batch") == self.batches).select("level", "path").collect()):
                run = read_stored(spark, path)
                if run is not None:  # else the batch had only known lines
                    self._keep(run.select(*RUN_COLUMNS), level, path)

    def add(self, lines: DataFrame) -> None:
        """Add one batch of distinct ``(doc_id, line_hash)`` rows, then compact full levels."""
        counted = lines.groupBy("line_hash").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        runs = [run for level in self.levels for run in level]
        seen = F.lit(False)
        if runs:
            # A line is in one run at most, so the join repeats no row.
            earlier = reduce(DataFrame.unionAll, runs).select("line_hash", F.lit(True).alias("found"))
            counted, seen = counted.join(earlier, "line_hash", "left"), F.coalesce("found", F.lit(False))
        path = f"{self.folder}/batches/{uuid.uuid4().hex}"
        parted = write_and_read(counted.select(*RUN_COLUMNS, seen.alias("seen")).sortWithinPartitions("seen", "line_hash"), path, ["seen"])
        self._keep(parted.where("not seen").select(*RUN_COLUMNS), 0, f"{path}/seen=false")
        if runs and parted.where("seen").take(1):
            self._keep(parted.where("seen").select(*RUN_COLUMNS), KNOWN, f"{path}/seen=true")
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = f"{self.folder}/level-{level + 1}/{uuid.uuid4().hex}"
            together = reduce(DataFrame.unionAll, self.levels[level]).repartition("line_hash").sortWithinPartitions("line_hash")
            self.levels[level], self.state = [], [entry for entry in self.state if entry[0] != level]
            level += 1
            self._keep(write_and_read(together, merged), level, merged)
        self.batches += 1
        self.spark.createDataFrame(self.state, "level int, path string").coalesce(1).write.parquet(f"{self.folder}/state/batch={self.batches}")

    def repeated(self, min_documents: int) -> DataFrame:
        """``(line_hash, last_doc)`` of every line seen in at least ``min_documents`` documents."""
        return (reduce(DataFrame.unionAll, [run for level in self.levels for run in level] + self.known)
                .groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
                .where(F.col("n_docs") >= min_documents).select("line_hash", "last_doc"))

    def _keep(self, run: DataFrame, level: int, path: str) -> None:
        self.state.append((level, path))
        while len(self.levels) <= level:
            self.levels.append([])
        (self.known if level == KNOWN else self.levels[level]).append(run)


def hashed_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """Distinct ``(doc_id, line_hash)`` rows of each row of ``docs``; rows with a null key give none."""
    ship_package(docs.sparkSession)
    out = T.StructType([T.StructField("doc_id", docs.schema[key].dataType), T.StructField("line_hash", T.BinaryType())])

    def run(batches):
        for batch in batches:
            ids, hashes = [], []
            for doc, body in zip(batch.column(0).to_pylist(), texts_of(batch, text)):
                found = {line_hash(line, min_chars) for line in body.split("\n")} - {None}
                ids.extend([doc] * len(found))
                hashes.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(hashes, pa.binary())],
                                             names=["doc_id", "line_hash"])

    return docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(run, out)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_documents: int = 3, batches: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """``(key, *keep, text, n_lines long, n_dropped long)`` for every row of ``docs``.

    Lines are split at ``\\n``; a null or empty text is one empty line.  A line
    whose key (see ``line_hash``) has at least ``min_chars`` code points and
    occurs in at least ``min_documents`` documents is dropped everywhere except
    in the document with the largest id that holds it, where all its lines
    stay.  The kept lines are joined by ``\\n`` again; ``n_lines`` counts the
    lines before dropping.

    Documents are added to the runs in ``batches`` batches, dealt by a hash of
    the id.  Rows that share an id count as one document; rows with a null id
    are returned unchanged.  ``keep`` names further columns to return; all
    others are ignored.
    """
    spark = docs.sparkSession
    root = f"{storage_root(spark)}/line_runs/{uuid.uuid4().hex}"
    lines = hashed_lines(docs, key, text, min_chars)
    staged = write_and_read(lines.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")),
                            f"{root}/lines", partition_by=["batch"])
    runs = LineRuns(spark, f"{root}/runs")
    for batch in range(batches):
        runs.add(staged.where(F.col("batch") == batch).select("doc_id", "line_hash").distinct())
    dropped = (staged.join(runs.repeated(min_documents), "line_hash").where("doc_id <> last_doc")
               .groupBy(F.col("doc_id").alias("_dropped_for")).agg(F.collect_set("line_hash").alias("_dropped")))
    columns = [key, *(c for c in keep if c not in (key, text))]
    judged = (docs.select(*columns, text).join(dropped, F.col(key) == F.col("_dropped_for"), "left")
              .drop("_dropped_for"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, before, gone = [], [], []
        for body, hashes in zip(texts_of(batch, text), batch.column("_dropped").to_pylist()):
            all_lines = body.split("\n")
            if hashes:
                hashes = set(hashes)
                left = [line for line in all_lines if line_hash(line, min_chars) not in hashes]
            else:
                left = all_lines
            kept.append("\n".join(left))
            before.append(len(all_lines))
            gone.append(len(all_lines) - len(left))
        return [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]

    return append_columns(judged, f"`{text}` string, n_lines long, n_dropped long", compute, keep=columns)

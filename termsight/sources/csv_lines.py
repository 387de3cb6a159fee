"""Raw ';'-separated contact extracts, stored as one row per text line.

A file is the lines sharing ``file_name`` in ``line_no`` order; its first
line is the header.  Fields are bound to columns by the header's names, so
files with different column orders load alike.  Header facts are reduced to
one small row per file and joined back to the lines by file name; adaptive
execution broadcasts that table when it is small and splits the lines of an
oversized file across tasks when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators.features import Split

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOM = "\ufeff"  # byte-order mark some exports put before the header


def unquote(c: Column) -> Column:
    """Drop one pair of wrapping double quotes."""
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(wrapped, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def canonical(c: Column) -> Column:
    """Our column name for a header name: dots become underscores, default is renamed."""
    return F.when(c == "default", F.lit("credit_default")).otherwise(F.regexp_replace(c, r"\.", "_"))


def parse_contact_lines(lines: DataFrame) -> Split:
    """Typed contact rows from extract lines, and the quarantined lines with a reason."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    clean = lines.select("file_name", "line_no", text.alias("text"))
    headers = (clean.groupBy("file_name")
               .agg(F.min_by("text", "line_no").alias("_raw_header"), F.min("line_no").alias("header_no"))
               .select("file_name", "header_no",
                       F.regexp_replace("_raw_header", f"^{BOM}", "").alias("header")))
    headers = headers.withColumn(
        "names", F.transform(F.split("header", ";", -1), lambda f: canonical(unquote(f))))
    layout = headers.select("file_name", "header_no", "header",
                            *[F.array_position("names", c).cast("int").alias(f"_pos_{c}")
                              for c in schema.SOURCE_COLUMNS])
    body = clean.join(layout, "file_name")
    unbommed = F.regexp_replace("text", f"^{BOM}", "")
    records = body.where((F.col("line_no") != F.col("header_no"))
                         & (F.trim(F.col("text")) != "")
                         & (unbommed != F.col("header")))
    fields = F.split("text", ";", -1)
    values = {c: unquote(F.try_element_at(fields, F.greatest(F.col(f"_pos_{c}"), F.lit(1)))) for c in schema.SOURCE_COLUMNS}
    checks: list[tuple[Column, Column]] = []
    for c in schema.SOURCE_COLUMNS:
        checks.append((F.col(f"_pos_{c}") == 0, F.lit(f"header lacks {c}")))
    checks.append((F.size(fields) != len(schema.SOURCE_COLUMNS),
                   F.concat(F.lit(f"expected {len(schema.SOURCE_COLUMNS)} fields, found "),
                            F.size(fields).cast("string"))))
    for c in schema.INTEGER_SOURCE_COLUMNS:
        v = values[c]
        checks.append((~v.rlike(INT_PATTERN) | v.try_cast("int").isNull(), F.lit(f"bad integer {c}")))
    for c in schema.DOUBLE_SOURCE_COLUMNS:
        checks.append((~values[c].rlike(DECIMAL_PATTERN), F.lit(f"bad decimal {c}")))
    reason = None
    for cond, why in checks:
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
    typed = []
    for c in schema.SOURCE_COLUMNS:
        if c in schema.INTEGER_SOURCE_COLUMNS:
            typed.append(values[c].try_cast("int").alias(c))
        elif c in schema.DOUBLE_SOURCE_COLUMNS:
            typed.append(values[c].try_cast("double").alias(c))
        else:
            typed.append(values[c].alias(c))
    flagged = records.withColumn("_reason", reason)
    accepted = (flagged.where(F.col("_reason").isNull())
                .select("file_name", F.col("line_no").cast("int").alias("line_no"), *typed))
    rejected = (flagged.where(F.col("_reason").isNotNull())
                .select("file_name", F.col("line_no").cast("int").alias("line_no"), F.col("_reason").alias("reason")))
    return Split(accepted, rejected)

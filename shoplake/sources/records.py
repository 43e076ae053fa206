"""Stream records: encode events as keyed JSON records, decode delivered batches.

A delivered batch is a row ``(batch_id, shard_id, invoked_at, records)`` whose
``records`` array holds ``(data, partition_key, sequence_number, arrival_ts)`` with
``data`` the base64 of one UTF-8 JSON event. Decoding explodes the array (keeping
each record's position), then checks, in order:

1. ``base64`` - data is present and, after removing ASCII white space, standard
   base64 (alphabet ``A-Z a-z 0-9 + /``, length a multiple of 4, ``=`` padding only
   at the end);
2. ``utf8`` - the bytes are valid UTF-8;
3. ``json`` - the text is exactly one JSON value (any kind, including ``42``,
   ``[1]`` and ``null``; bare ``NaN`` / ``Infinity`` count as numbers).

Every record lands in exactly one of *good* and *rejected*, and a bad record never
fails its batch. Steps 1 and 2 are built-in expressions; step 3 is the strict JSON
check of :mod:`shoplake.functions.jsontext`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.jsontext import with_json_check
from shoplake.schema import EVENT_FIELDS

STRICT_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
ASCII_SPACE = r"[ \t\n\r\f\u000B]"


def encode_records(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Each event as a record keyed by ``key``: one JSON object with all 11 fields.

    Every field is present even when null; text keeps its Unicode; amount is a JSON
    number, with a NaN written as the bare token ``NaN`` (Spark's writer quotes it,
    so that one field is patched; the pattern cannot occur inside an escaped string).
    """
    body = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    body = F.regexp_replace(body, r'"amount":"(NaN|-?Infinity)"', r'"amount":$1')
    return events.select(
        F.col("event_id"),
        F.col(key).alias("partition_key"),
        body.alias("data"),
    )


def base64_records(records: DataFrame) -> DataFrame:
    """Records with ``data`` replaced by its base64 text, as a stream delivers it."""
    return records.withColumn("data", F.base64(F.encode(F.col("data"), "UTF-8")))


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per delivered record with its batch fields and 1-based position."""
    exploded = batches.select(
        "batch_id", "shard_id", "invoked_at", F.posexplode("records").alias("_pos", "_rec")
    )
    return exploded.select(
        "batch_id",
        "shard_id",
        "invoked_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_rec.data").alias("data"),
        F.col("_rec.partition_key").alias("partition_key"),
        F.col("_rec.sequence_number").alias("sequence_number"),
        F.col("_rec.arrival_ts").alias("arrival_ts"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the record decodes) and ``payload`` (one JSON line)."""
    cleaned = F.regexp_replace(F.col("data"), ASCII_SPACE, "")
    b64_ok = F.col("data").isNotNull() & cleaned.rlike(STRICT_BASE64)
    raw = F.when(b64_ok, F.unbase64(cleaned))
    text = F.try_validate_utf8(raw.cast("string"))
    staged = records.withColumn("_b64_ok", b64_ok).withColumn("_text", F.when(raw.isNotNull(), text))
    staged = staged.withColumn("_utf8_ok", F.col("_b64_ok") & F.col("_text").isNotNull())
    staged = with_json_check(staged, "_text", "_json")
    reason = (
        F.when(~F.col("_b64_ok"), "base64")
        .when(~F.col("_utf8_ok"), "utf8")
        .when(F.col("_json.kind") == "invalid", "json")
    )
    return staged.withColumn("reason", reason).withColumn(
        "payload", F.when(reason.isNull(), F.col("_json.text"))
    ).withColumn("payload_kind", F.when(reason.isNull(), F.col("_json.kind"))).withColumn(
        "payload_types", F.when(reason.isNull(), F.col("_json.types"))
    ).drop("_b64_ok", "_text", "_utf8_ok", "_json")


def decode_records(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered batches into decoded records and rejected records with a reason."""
    classified = classify_records(explode_batches(batches))
    good = classified.filter(F.col("reason").isNull())
    rejected = classified.filter(F.col("reason").isNotNull())
    return good, rejected


def decoded_records(batches: DataFrame) -> DataFrame:
    """The records of delivered batches that decode, with their payload as one JSON line."""
    good, _ = decode_records(batches)
    return good.select("batch_id", "shard_id", "sequence_number", "partition_key", "arrival_ts", "payload")


def rejected_records(batches: DataFrame) -> DataFrame:
    """The records of delivered batches that do not decode, with the first failing check."""
    _, bad = decode_records(batches)
    return bad.select("batch_id", "shard_id", "sequence_number", "reason")


def record_delivery_dedupe(batches: DataFrame) -> DataFrame:
    """Per (shard, sequence number): its first delivery's batch and number of deliveries."""
    recs = explode_batches(batches)
    first = F.min(F.struct(F.col("invoked_at"), F.col("batch_id")))
    return recs.groupBy("shard_id", "sequence_number").agg(
        first["batch_id"].alias("first_batch_id"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )


def delivery_latency_by_shard(batches: DataFrame) -> DataFrame:
    """Per shard: non-empty batches, records, mean and max arrival-to-invocation delay (s)."""
    from shoplake.functions.timeparse import epoch_micros

    recs = explode_batches(batches)
    delay = (epoch_micros(F.col("invoked_at")) - epoch_micros(F.col("arrival_ts"))) / F.lit(1_000_000.0)
    return recs.groupBy("shard_id").agg(
        F.count_distinct("batch_id").cast("long").alias("batches"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.avg(delay).alias("avg_latency_s"),
        F.max(delay).alias("max_latency_s"),
    )

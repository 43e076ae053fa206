"""Stream-record jobs over delivered batches: decoding, quarantine, contract, delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import contract
from shoplake.plans import inputs
from shoplake.sources import records


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "record_batches")


def encode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze event as a JSON record keyed by user."""
    return records.encode_records(inputs.bronze(spark, data_dir))


def decode_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records whose payload decodes, with the payload as one JSON line."""
    return records.decoded_records(_batches(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records that do not decode, with the reason."""
    return records.rejected_records(_batches(spark, data_dir))


def record_delivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (shard, sequence number): first delivering batch and number of deliveries."""
    return records.record_delivery_dedupe(_batches(spark, data_dir))


def delivery_latency_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: batches, records and arrival-to-invocation latency."""
    return records.delivery_latency_by_shard(_batches(spark, data_dir))


def validate_event_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations of every decoded record."""
    good, _ = records.decode_records(_batches(spark, data_dir))
    return contract.validate_contract(good)


def contract_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records per contract violation code."""
    return contract.violation_summary(validate_event_contract(spark, data_dir))

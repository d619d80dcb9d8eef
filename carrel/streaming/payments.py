"""Streaming jobs for payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from carrel.functions.times import truncate_to_hour
from carrel.jobs.fees import settle
from carrel.operators.joins import join_dimension
from carrel.plans.penalties import ARRIVAL_ORDER, REQUEST_KEY
from carrel.sources.warehouse import Layer
from carrel.streaming.feeds import apply_increments_once, process_available_batches

REQUEST_FIRST_SEEN = "request_sightings"
KNOWN_REQUESTS = "known_requests"
HOURLY_CHANGES = "hourly_request_changes"
HOURLY_REQUESTS = "hourly_requests"


def settle_payment_stream(layer: Layer, requests_df: DataFrame) -> None:
    """Settle penalties in the order their payment requests were received. No penalty is paid twice."""
    process_available_batches(
        requests_df,
        layer,
        "settle",
        lambda batch_df, load_id: settle(layer, batch_df, load_id, order=ARRIVAL_ORDER),
    )


def count_hourly_requests(
    layer: Layer, requests_df: DataFrame, penalties_df: DataFrame
) -> None:
    """Maintain ``hourly_requests``: counts of deliveries and of new, duplicate, late and unknown-penalty requests.

    A redelivery must be detected no matter how late it arrives, so a watermark could never evict state. The
    deduplication state is therefore stored in a table instead of executor memory. Each batch logs its changes
    first, then reads and rewrites only the affected key ranges, which is safe to retry after a failure.
    """
    first_seen_table = layer.load_table(REQUEST_FIRST_SEEN)
    changes_table = layer.load_table(HOURLY_CHANGES)
    known_table = layer.ranged_table(KNOWN_REQUESTS, "coalesce(request.request_id, 0)")
    hourly_table = layer.ranged_table(
        HOURLY_REQUESTS, "bigint(unix_date(date(hour_start)))"
    )

    def update_counts(batch_df: DataFrame, load_id: str) -> None:
        if not first_seen_table.has_load(load_id):
            keys_df = batch_df.select(struct(*REQUEST_KEY).alias("request"))
            known_df = (
                known_table.read_around(keys_df) if known_table.exists() else None
            )
            first_seen_table.add_load(
                _find_first_seen_requests(batch_df, known_df, penalties_df), load_id
            )
        first_seen_df = first_seen_table.read_load(load_id)
        known_table.upsert(
            first_seen_df.select("request"), first_seen_df.drop("replaces")
        )
        apply_increments_once(
            hourly_table,
            changes_table,
            load_id,
            _hourly_increments(batch_df, first_seen_df),
            ["hour_start"],
        )

    process_available_batches(requests_df, layer, "hourly", update_counts)


def _find_first_seen_requests(
    batch_df: DataFrame, known_df: DataFrame | None, penalties_df: DataFrame
) -> DataFrame:
    """Return requests that are new or predate their stored first-seen record, which is returned in ``replaces``."""
    request_col = struct(*REQUEST_KEY).alias("request")
    first_seen_col = struct("received_at", "is_unknown")
    earliest_df = batch_df.groupBy(*REQUEST_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    in_batch_id_range = col("id").between(
        *batch_df.agg(F.min("penalty_id"), F.max("penalty_id")).first()
    )
    penalty_ids_df = penalties_df.filter(in_batch_id_range).selectExpr(
        "id AS penalty_id", "TRUE AS exists"
    )
    incoming_df = (
        join_dimension(
            earliest_df, penalty_ids_df, "penalty_id", "left", keys_from=batch_df
        )
        .withColumn("is_unknown", isnull("exists"))
        .select(request_col, "received_at", "is_unknown")
    )
    matched_df = (
        incoming_df.limit(0)
        if known_df is None
        else known_df.join(earliest_df.select(request_col), "request", "left_semi")
    )
    previous_df = matched_df.groupBy("request").agg(
        F.min(first_seen_col).alias("replaces")
    )
    return incoming_df.join(previous_df, "request", "left").filter(
        "replaces IS NULL OR received_at < replaces.received_at"
    )


def _hourly_increments(batch_df: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    signed_df = first_seen_df.selectExpr(
        "request.payment_date",
        "stack(2, received_at, is_unknown, 1, replaces.received_at, replaces.is_unknown, -1) AS (at, unknown, sign)",
    ).filter("at IS NOT NULL")
    increments_df = signed_df.selectExpr(
        "at AS hour_start",
        "0 AS deliveries",
        "sign AS new_requests",
        "-sign AS redeliveries",
        "IF(payment_date < date(at), sign, 0) AS late_requests",
        "IF(unknown, sign, 0) AS unknown_penalty",
    ).union(batch_df.selectExpr("received_at", "1", "0", "1", "0", "0"))
    return increments_df.withColumn("hour_start", truncate_to_hour("hour_start"))

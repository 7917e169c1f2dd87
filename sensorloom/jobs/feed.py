"""Live feed jobs: route records to per-component channels and deliver to authorised subscribers.

A channel is named ``<service>.<aid>.<cid>``. A request lists channels, and is accepted or rejected
as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.documents import json_string
from sensorloom.functions.times import epoch_micros
from sensorloom.operators.changelog import diff_snapshots
from sensorloom.operators.interval import range_join
from sensorloom.operators.rows import (
    with_column_computed_once,
    prepare_for_skew_join,
    union_all,
)
from sensorloom.operators.series import Series, latest, least
from sensorloom.sources import platform
from sensorloom.sources.platform import LOG_POSITION_SCHEMA, RECORD_SCHEMA, RECORD_ID
from sensorloom.sources.stored import (
    AppendTable,
    BucketedTable,
    BatchJournal,
    KeyedTable,
    TimeIndex,
)
from sensorloom.streaming.job import (
    ONE_OFF,
    Job,
    RunOptions,
    multiplex_streams,
    demultiplex_batch,
)

__all__ = [
    "subscription_status",
    "component_split_job",
    "channel_feed_job",
    "split_to_feed_job",
    "feed_grant_revocation",
    "access_periods",
]

# Response statuses defined by the feed protocol.
STATUS_ACCEPTED = "OK"
STATUS_INVALID = "Invalid Input"
STATUS_DENIED = "Invalid Token For Account"

_SERVICE_PATTERN = r"r'\A[A-Za-z0-9]+\z'"
_UUID_PATTERN = r"r'\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z'"
_MESSAGE_SCHEMA = f"{LOG_POSITION_SCHEMA}, topic STRING, payload STRING"
_MESSAGE_ID = ("topic", *RECORD_ID)
_GRANT_KEY = ("principal", "aid")
_SUBSCRIPTION_SCHEMA = """request_id BIGINT, topic STRING, subscribed_at TIMESTAMP_NTZ,
    ends_at TIMESTAMP_NTZ"""
_IS_WELL_FORMED = f"""(service RLIKE {_SERVICE_PATTERN} AND forall(
    components, entry -> get(entry, 0) RLIKE {_UUID_PATTERN} AND get(entry, 1) RLIKE {_UUID_PATTERN})) IS TRUE"""
_TOPICS_EXPR = "array_distinct(transform(components, e -> concat_ws('.', service, slice(e, 1, 2))))"


def get_channel_table(job: Job) -> BucketedTable:
    """Return the channel table. ``lookup`` reads one channel, or unroutable records for None."""
    return BucketedTable(
        job.spark, job.path("channels"), f"{RECORD_SCHEMA}, channel STRING", "channel"
    )


def get_delivery_table(job: Job) -> BucketedTable:
    """Return the table of delivered messages. ``lookup`` reads the feed for one request."""
    schema = f"request_id BIGINT, {_MESSAGE_SCHEMA}"
    return BucketedTable(job.spark, job.path("deliveries"), schema, "request_id")


def with_channel(records: DataFrame, service: str = "metrics") -> DataFrame:
    """Add a ``channel`` column, null unless the JSON aid and cid are both non-empty strings."""
    aid, cid = (
        json_string(f"try_variant_get(_document, '$.{name}')")
        for name in ("aid", "cid")
    )
    channel = F.when(
        (aid != "") & (cid != ""), F.concat_ws(".", F.lit(service), aid, cid)
    )
    parsed = with_column_computed_once(
        records, "_document", F.try_parse_json("payload")
    )
    return parsed.withColumn("channel", channel).drop("_document")


def authorize_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Add each request's ``status`` and the distinct ``topics`` it may subscribe to.

    Invalid input takes precedence over denied access. A denial reports the first unauthorised
    account in the request.
    """
    denials = (
        requests.selectExpr(
            "request_id",
            "posexplode(array_distinct(transform(components, e -> get(e, 0)))) AS (position, aid)",
            "principal",
        )
        .join(
            prepare_for_skew_join(grants.distinct()), ["principal", "aid"], "left_anti"
        )
        .groupBy("request_id")
        .agg(F.min_by("aid", "position").alias("denied"))
    )
    status = F.when(~F.expr(_IS_WELL_FORMED), STATUS_INVALID).otherwise(
        F.coalesce(
            F.concat(F.lit(f"{STATUS_DENIED} "), "denied"), F.lit(STATUS_ACCEPTED)
        )
    )
    return (
        requests.join(denials, "request_id", "left")
        .withColumn("status", status)
        .withColumn(
            "topics",
            F.expr(f"if(status = '{STATUS_ACCEPTED}', {_TOPICS_EXPR}, array())"),
        )
        .drop("denied")
    )


def subscriptions(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per accepted request and topic, active during ``[subscribed_at, ends_at)``."""
    authorized_topics = authorize_requests(requests, grants).select(
        "request_id", "topics"
    )
    return authorized_topics.join(
        _with_request_end_times(requests), "request_id"
    ).select(
        "request_id", F.explode("topics").alias("topic"), "subscribed_at", "ends_at"
    )


def build_revocable_subscriptions(
    requested_topics: DataFrame, changes: DataFrame
) -> DataFrame:
    """Authorise (request, topic) rows against a changelog of grants and revocations.

    A request is accepted if its principal has access to all of its accounts at subscription time.
    Each topic's subscription ends no later than the next revocation for its account.
    """
    timeline = union_all(
        [
            requested_topics.withColumn("at", F.col("subscribed_at")),
            _resolve_access_states(changes),
        ]
    )
    # Grant changes have a null request_id, so they sort before requests with the same timestamp.
    topic_access = (
        Series.of(timeline, _GRANT_KEY, ["at", "request_id", "topic"])
        .running(is_held=latest(F.col("holds")))
        .remaining(withdrawn_at=least(F.when(~F.col("holds"), F.col("at"))))
        .rows.filter("request_id IS NOT NULL")
    )
    channel = F.struct("topic", F.least("ends_at", "withdrawn_at").alias("ends_at"))
    return (
        topic_access.groupBy("principal", "request_id", "subscribed_at")
        .agg(
            F.expr("every(is_held IS TRUE) AS is_held"),
            F.collect_list(channel).alias("channels"),
        )
        .filter("is_held")
        .select("principal", "request_id", "subscribed_at", F.inline("channels"))
    )


def start_splitter(job: Job, records: DataFrame) -> BucketedTable:
    """Start routing records to channels. Unroutable ones get a null channel in the same write."""
    channels = get_channel_table(job)
    job.start("splitter", with_channel(records), channels.commit)
    return channels


def start_feed(job: Job, messages: DataFrame, data_dir: str) -> BucketedTable:
    """Start delivering each message exactly once to every subscription active at its log time.

    Subscriptions are materialised, and recomputed only when the requests or grants change.
    """
    deliveries = get_delivery_table(job)
    subscription_table = job.table("subscriptions", _SUBSCRIPTION_SCHEMA)
    sources = ("feed_requests", "account_grants")

    def process_batch(batch: DataFrame, token: str) -> None:
        version = platform.version(job.spark, data_dir, *sources)
        if version not in subscription_table.tokens():
            requests, grants = (
                platform.read(job.spark, data_dir, name) for name in sources
            )
            subscription_table.commit(subscriptions(requests, grants), version)
        _deliver_messages(
            deliveries, batch, subscription_table.read_commit(version), token
        )

    job.start("feed", _select_messages(messages), process_batch)
    return deliveries


def subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status and channel count for each feed request."""
    requests = platform.read(spark, data_dir, "feed_requests")
    responses = authorize_requests(
        requests, platform.read(spark, data_dir, "account_grants")
    )
    return responses.selectExpr(
        "request_id", "status", "bigint(size(topics)) AS channels"
    )


def component_split_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Split the shared metrics topic into a channel per component, with payloads unchanged."""
    job = Job(spark, "component-split", run)
    records = platform.stream(spark, data_dir, "metric_records")
    channels = start_splitter(job, records)
    job.wait()
    return platform.filter_not_null(channels.read(), "channel").select(
        *RECORD_ID, "channel", "payload"
    )


def channel_feed_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Deliver channel messages to the authorised subscriptions, and return the deliveries."""
    job = Job(spark, "channel-feed", run)
    deliveries = start_feed(
        job, platform.stream(spark, data_dir, "channel_records"), data_dir
    )
    job.wait()
    return deliveries.read().select("request_id", "topic", *RECORD_ID, "payload")


def split_to_feed_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Stream the splitter's output to subscribers, and return delivery totals per request."""
    job = Job(spark, "split-to-feed", run)
    records = platform.stream(spark, data_dir, "metric_records")
    channels = start_splitter(job, records)
    if run.interval is None:
        # The splitter must drain its backlog first, or the feed's input would be incomplete.
        job.wait()
    routed = platform.filter_not_null(channels.stream(), "channel").withColumn(
        "topic", F.col("channel")
    )
    deliveries = start_feed(job, routed, data_dir)
    job.wait()
    return (
        deliveries.read()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("topic").alias("channels"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
    )


def feed_grant_revocation(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Deliver channel messages, ending subscriptions to an account when access to it is revoked.

    Each micro-batch applies its grant changes to the affected principals only, then delivers its
    messages. The feed never waits for changes, and a new grant does not reactivate a subscription.
    """
    job = Job(spark, "revocable-feed", run)
    changes = _filter_valid_grant_changes(
        platform.stream(spark, data_dir, "grant_changes")
    )
    schema = f"principal STRING, {_SUBSCRIPTION_SCHEMA}"
    principal_key = ["principal"]
    changelog = AppendTable(
        spark, job.path("grant_changes"), changes.schema, principal_key
    )
    subscription_table = KeyedTable(
        spark,
        job.path("listening"),
        schema,
        [*principal_key, "request_id", "topic"],
        bucket_by=principal_key,
    )
    version_journal = BatchJournal(spark, job.path("request_versions"), None)
    deliveries = get_delivery_table(job)

    def process_batch(batch: DataFrame, token: str) -> None:
        previous_version, version = version_journal.decide(
            token, lambda _: platform.version(spark, data_dir, "feed_requests")
        )
        requested_topics = AppendTable(
            spark, job.path(f"wishes/{version}"), f"aid STRING, {schema}", principal_key
        )
        new_changes = demultiplex_batch(batch, "changes")
        if version != previous_version:
            requested_topics.commit(
                _explode_requested_topics(
                    platform.read(spark, data_dir, "feed_requests")
                ),
                version,
            )
        if version != previous_version or not new_changes.isEmpty():
            changelog.commit(new_changes, token)
            changed_principals = (
                changelog.read_commit(token).select(*principal_key).distinct()
            )
            key_filter = changed_principals if version == previous_version else None
            new_snapshot = build_revocable_subscriptions(
                requested_topics.read(among=key_filter),
                changelog.read(among=key_filter),
            )
            old_snapshot = subscription_table.read(among=key_filter)
            subscription_table.commit(
                diff_snapshots(old_snapshot, new_snapshot, subscription_table.keys),
                token,
            )
        _deliver_messages(
            deliveries,
            demultiplex_batch(batch, "messages"),
            subscription_table.read(),
            token,
        )

    messages = _select_messages(platform.stream(spark, data_dir, "channel_records"))
    job.run(
        multiplex_streams({"changes": changes, "messages": messages}), process_batch
    )
    return deliveries.read().select("request_id", "topic", *RECORD_ID, "payload")


def access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access intervals ``[granted_at, withdrawn_at)`` per principal and account.

    Repeated grants, and revocations reversed at the same timestamp, do not split an interval.
    ``withdrawn_at`` is null if access is still active.
    """
    access_states = _resolve_access_states(
        _filter_valid_grant_changes(platform.read(spark, data_dir, "grant_changes"))
    )
    return (
        Series.of(
            access_states,
            _GRANT_KEY,
            ["at"],
            lambda w: {"held": F.lag("holds", 1, False).over(w)},
        )
        .remaining(withdrawn_at=least(F.when(~F.col("holds"), F.col("at"))))
        .rows.filter("holds AND NOT held")
        .selectExpr(*_GRANT_KEY, "at AS granted_at", "withdrawn_at")
    )


def _filter_valid_grant_changes(changes: DataFrame) -> DataFrame:
    return platform.filter_not_null(changes, *_GRANT_KEY).filter(
        "action IN ('grant', 'withdraw')"
    )


def _resolve_access_states(changes: DataFrame) -> DataFrame:
    """Return the final access state (``holds``) per principal, account and timestamp (``at``)."""
    has_access = F.max_by("action", "change_id") == "grant"
    return changes.groupBy(*_GRANT_KEY, F.col("changed_at").alias("at")).agg(
        has_access.alias("holds")
    )


def _with_request_end_times(requests: DataFrame) -> DataFrame:
    """Add ``ends_at``: when the connection closes or sends its next request, accepted or not."""
    return Series.of(
        requests.select("request_id", "connection_id", "subscribed_at", "closed_at"),
        ["connection_id"],
        ["subscribed_at", "request_id"],
        lambda window: {
            "ends_at": F.least("closed_at", F.lead("subscribed_at").over(window))
        },
    ).rows


def _explode_requested_topics(requests: DataFrame) -> DataFrame:
    """Return one row per well-formed request and topic, without checking authorisation."""
    topics = requests.filter(_IS_WELL_FORMED).selectExpr(
        "request_id", "principal", f"{_TOPICS_EXPR} topics"
    )
    return (
        topics.join(_with_request_end_times(requests), "request_id")
        .withColumn("topic", F.explode("topics"))
        .withColumn("aid", F.expr("split_part(topic, '.', 2)"))
    )


def _select_messages(records: DataFrame) -> DataFrame:
    return platform.filter_not_null(records, "payload").select(
        *_MESSAGE_ID, "log_time", "payload"
    )


def _deliver_messages(
    deliveries: BucketedTable,
    messages: DataFrame,
    topic_subscriptions: DataFrame,
    token: str,
) -> None:
    """Commit one delivery per message and subscription active at the message's log time.

    The input may contain duplicates. A duplicate has the same log time as the original, so
    deduplication only checks earlier deliveries within the batch's time range.
    """
    timestamped = messages.withColumn("micros", epoch_micros("log_time"))
    min_micros, max_micros = timestamped.agg(F.min("micros"), F.max("micros")).first()
    if min_micros is None:
        return
    index = TimeIndex(deliveries, epoch_micros.sql("log_time"))
    delivered_ids = (
        index.read_between(min_micros, max_micros, before=token)
        .select(*_MESSAGE_ID)
        .distinct()
    )
    new_messages = timestamped.dropDuplicates([*_MESSAGE_ID]).join(
        delivered_ids, [*_MESSAGE_ID], "left_anti"
    )
    intervals = topic_subscriptions.select(
        "request_id",
        "topic",
        F.greatest(epoch_micros("subscribed_at"), F.lit(min_micros)).alias(
            "first_micros"
        ),
        F.least(epoch_micros("ends_at") - 1, F.lit(max_micros)).alias("last_micros"),
    )
    new_deliveries = range_join(
        new_messages, intervals, ["topic"], "micros", "first_micros", "last_micros"
    )
    index.commit(new_deliveries, token, newest=max_micros)

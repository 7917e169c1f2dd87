"""Jobs that evaluate readings against threshold rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.numbers import finite_or_null
from sensorloom.functions.times import epoch_micros
from sensorloom.operators.changelog import diff_snapshots
from sensorloom.operators.interval import range_join
from sensorloom.operators.rows import union_all
from sensorloom.operators.series import Series, total
from sensorloom.sources import platform
from sensorloom.sources.platform import EVENT_ORDER, RECORD_ID
from sensorloom.sources.stored import KeyedTable
from sensorloom.streaming.job import ONE_OFF, Job, RunOptions
from sensorloom.workspace import materialize

__all__ = [
    "rule_alert_job",
    "rule_engine_service",
    "rule_history_alerts",
    "sustained_rule_breaches",
]

COMPARISONS = (">", ">=", "<", "<=")

_VALIDATION_ERROR_EXPR = f"""CASE WHEN (comparison IN {COMPARISONS}) IS NOT TRUE THEN 'unknown comparison'
                 WHEN {finite_or_null.sql("threshold")} IS NULL THEN 'no finite threshold' END"""
_IS_BREACHED = " OR ".join(
    f"comparison = '{op}' AND dvalue {op} threshold" for op in COMPARISONS
)
_ALERT_COLUMNS = ("rule_id", *RECORD_ID, "cid", "on_ms", "dvalue", "threshold")
_ALERT_SCHEMA = """rule_id BIGINT, log_partition BIGINT, log_offset BIGINT, cid STRING, on_ms BIGINT,
    dvalue DOUBLE, threshold DOUBLE"""


def filter_active_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(f"enabled AND {_VALIDATION_ERROR_EXPR} IS NULL")


def unusable_rules(rules: DataFrame) -> DataFrame:
    """Return enabled rules that fail validation, with the reason in the ``flaw`` column."""
    return rules.withColumn("flaw", F.expr(_VALIDATION_ERROR_EXPR)).filter(
        "enabled AND flaw IS NOT NULL"
    )


def evaluate_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Join numeric readings to their component's active rules and return one row per breach."""
    breaches = readings.join(filter_active_rules(rules), "cid").filter(_IS_BREACHED)
    return breaches.select(*_ALERT_COLUMNS)


class RuleEngine:
    """A service that evaluates a stream of readings against rules that can change at runtime.

    Each batch uses the latest published rules and tags its ``alerts`` with their version. It also
    appends a row to ``heartbeats``, even if the batch is empty, so that monitoring can distinguish
    an idle engine from a failed one.
    """

    def __init__(self, job: Job):
        rule_schema = platform.SCHEMAS["alert_rules"]
        heartbeat_schema = (
            "beat_time TIMESTAMP_LTZ, rules_version STRING, readings BIGINT"
        )
        self._job = job
        self.rules = KeyedTable(job.spark, job.path("rules"), rule_schema, ["rule_id"])
        self.alerts = job.table("alerts", f"{_ALERT_SCHEMA}, rules_version STRING")
        self.heartbeats = job.table("heartbeats", heartbeat_schema)

    def publish(self, rules: DataFrame, version: str) -> None:
        """Replace the full rule set, effective from the next batch. Only the diff is stored."""
        self.rules.commit(
            diff_snapshots(self.rules.read(), rules, self.rules.keys), version
        )

    def start(self, metrics: DataFrame) -> StreamingQuery:
        if not self.rules.tokens():
            raise ValueError("publish the rules before starting the engine")
        return self._job.start(
            "main", self._job.ticking(_select_numeric_readings(metrics)), self._check
        )

    def _check(self, readings: DataFrame, token: str) -> None:
        version = self.rules.versions()[-1]
        version_col = F.lit(version).alias("rules_version")
        if not readings.isEmpty():
            alerts = evaluate_rules(readings, self.rules.read_version(version))
            self.alerts.commit(alerts.select("*", version_col), token)
        heartbeat = readings.agg(
            F.count("*").alias("readings"), F.now().alias("beat_time"), version_col
        )
        self.heartbeats.commit(heartbeat, token)


def rule_alert_job(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Append an alert each time a reading breaches one of its component's active rules.

    On each start, enabled rules that fail validation are written to the ``unusable_rules`` table.
    """
    job = Job(spark, "rule-alerts", run)
    rules = platform.read(spark, data_dir, "alert_rules")
    invalid_rules = unusable_rules(rules)
    job.table("unusable_rules", invalid_rules.schema).commit(invalid_rules, job.id)

    readings = _select_numeric_readings(platform.stream(spark, data_dir, "metrics"))
    # Joining per batch lets adaptive query execution split a skewed component across tasks.
    return job.append(
        readings, "alerts", lambda batch: evaluate_rules(batch, rules)
    ).read()


def rule_engine_service(
    spark: SparkSession, data_dir: str, run: RunOptions = ONE_OFF
) -> DataFrame:
    """Run the rule engine with the platform's current rules and return its alerts.

    While it runs, any process can update the rules with ``RuleEngine.publish`` on the same folder.
    """
    job = Job(spark, "rule-engine", run)
    engine = RuleEngine(job)
    engine.publish(platform.read(spark, data_dir, "alert_rules"), version=job.id)
    engine.start(platform.stream(spark, data_dir, "metrics"))
    job.wait()
    return engine.alerts.read()


def rule_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts expected under the rule versions in effect at each reading's log time.

    Use this to audit a running engine. ``alert_rules`` holds the initial rules. Each change upserts
    or deletes a rule as of its timestamp, and the highest change_id wins a tie.
    """
    metrics = platform.read(spark, data_dir, "metrics").withColumn(
        "at", epoch_micros("log_time")
    )
    min_time, max_time = (
        F.lit(bound).cast("long")
        for bound in metrics.agg(F.min("at"), F.max("at")).first()
    )
    changes = platform.read(spark, data_dir, "rule_changes").filter(
        "action IN ('upsert', 'delete')"
    )
    history = union_all([platform.read(spark, data_dir, "alert_rules"), changes])
    # The initial rules have a null timestamp, so they sort before all changes.
    versions = Series.of(
        history.withColumn("since", epoch_micros("changed_at")),
        ["rule_id"],
        ["since", "change_id"],
        lambda window: {"last": F.least(F.lead("since").over(window) - 1, max_time)},
    ).rows.withColumn("first", F.greatest("since", min_time))
    active_versions = filter_active_rules(
        versions.filter("action IS DISTINCT FROM 'delete'")
    )
    rule_intervals = active_versions.select(
        "rule_id", "cid", "comparison", "threshold", "first", "last"
    )
    readings = platform.filter_numeric(platform.filter_not_null(metrics, "cid"))
    joined = range_join(
        readings,
        materialize(rule_intervals, "rule-spans"),
        ["cid"],
        "at",
        "first",
        "last",
    )
    return joined.filter(_IS_BREACHED).select(*_ALERT_COLUMNS)


def sustained_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal runs of consecutive readings that breach a rule for at least its hold time.

    Rules with the same condition are evaluated once. Runs are found as gaps and islands: the
    running count of non-breaching readings is constant within a run, so it serves as the run ID.
    """
    condition_key = ["cid", "comparison", "threshold"]
    rules = filter_active_rules(platform.read(spark, data_dir, "alert_rules"))
    evaluated = (
        platform.to_time_series(platform.read(spark, data_dir, "metrics"))
        .join(rules.select(*condition_key).distinct(), "cid")
        .withColumn("breached", F.expr(_IS_BREACHED))
    )
    breach_runs = (
        Series.of(evaluated, condition_key, EVENT_ORDER)
        .running(calm_so_far=total(F.expr("bigint(NOT breached)")))
        .rows.filter("breached")
        .groupBy(*condition_key, "calm_so_far")
        .agg(
            F.min(F.struct(*EVENT_ORDER)).alias("opening"),
            F.max("on_ms").alias("end_ms"),
            F.count("*").alias("readings"),
            F.min("dvalue").alias("value_min"),
            F.max("dvalue").alias("value_max"),
        )
    )
    duration_ms = F.col("end_ms").cast("decimal(20)") - F.col("opening.on_ms")
    hold_ms = F.coalesce("hold_seconds", F.lit(0)).cast("decimal(20)") * 1000
    return (
        breach_runs.join(rules, condition_key)
        .filter(duration_ms >= hold_ms)
        .selectExpr(
            "rule_id",
            "opening.log_partition",
            "opening.log_offset",
            "opening.on_ms AS start_ms",
            "end_ms",
            "readings",
            "value_min",
            "value_max",
        )
    )


def _select_numeric_readings(metrics: DataFrame) -> DataFrame:
    readings = platform.filter_numeric(platform.filter_not_null(metrics, "cid"))
    return readings.select(*RECORD_ID, "cid", "on_ms", "dvalue")

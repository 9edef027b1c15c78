"""One alert for each failed request of the assistant, as the question log arrives.

The question and the failure are two rows of the log that may come in either order and in different batches. Spark keeps
what is known of each request as keyed state, so an alert is written once, when both rows are there. A failure whose
question has not come yet is noted as waiting; :func:`error_alerts` reads it as an alert without a question.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from comptoir.functions.expressions import conform
from comptoir.session import work_dir
from comptoir.sources.month_tables import table_exists
from comptoir.sources.schema import AUDIT_LOG

# The function that keeps the state runs in Python workers and travels with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERTS = "request_id bigint, agent_name string, failed_at timestamp_ntz, asked_at timestamp_ntz, user string, request_message string"
#: Stored bytes of the log per batch of the stream; over a million rows.
BATCH_BYTES = 32 * 1024 * 1024
FAILURE, QUESTION = ["agent_name", "failed_at"], ["asked_at", "user", "request_message"]
#: Times travel as text, which keeps them exact.
KNOWN = "failed boolean, agent_name string, failed_at string, asked boolean, asked_at string, user string, request_message string"


def _field(json: str, name: str) -> F.Column:
    """A text field of a JSON object; null if the whole text is no valid JSON."""
    return F.try_variant_get(F.try_parse_json(json), f"$.{name}", "string")


def questions_and_failures(log: DataFrame) -> DataFrame:
    """The log's questions and failed answers, with what an alert needs of each."""
    is_question, at = F.col("log_type") == "REQUEST", F.col("created_at").cast("string")
    failed = (F.col("log_type") == "RESPONSE") & (_field("response_data", "status") == "error")
    own = lambda condition, value: F.when(condition, value)
    return log.where(F.col("request_id").isNotNull() & (is_question | failed)).select(
        "request_id", (~is_question).alias("failed"), own(~is_question, F.col("agent_name")).alias("agent_name"),
        own(~is_question, at).alias("failed_at"), is_question.alias("asked"), own(is_question, at).alias("asked_at"),
        own(is_question, _field("request_context", "user")).alias("user"), own(is_question, F.col("request_message")).alias("request_message"))


def _match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a request's new rows to what is known of it; gives a row when its failure or the whole alert becomes known."""
    failed, *known = state.get if state.exists else (False, None, None, False, None, None, None)
    failure, (asked, *question) = known[:2], known[2:]
    before = failed, asked
    for batch in batches:
        # Most groups hold one or two rows, for which plain values are much faster than operations on the whole frame.
        for row in zip(*(batch[c].tolist() for c in ["failed", *FAILURE, "asked", *QUESTION])):
            has_failed, agent, failed_at, has_asked, *asking = (None if pd.isna(v) else v for v in row)
            if has_failed and not failed:
                failed, failure = True, [agent, failed_at]
            if has_asked and not asked:
                asked, question = True, asking
    if (failed, asked) != before:
        state.update((failed, *failure, asked, *question))
        if failed:
            yield pd.DataFrame([[key[0], *failure, *question, asked]], columns=["request_id", *FAILURE, *QUESTION, "complete"])


def stream_alerts(spark: SparkSession, log: str, alerts: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    """Start the alert stream over the log files under ``log``; returns the running (or finished) query.

    A batch takes the waiting files up to ``BATCH_BYTES``, or ``files_per_batch`` files if that is given. A batch costs
    some seconds whatever it holds, so a log of many small files is read in a few batches.

    Every batch writes its alerts to a folder of its own under ``alerts``, so a batch that runs again after a failure
    replaces what it wrote. Started again with the same ``checkpoint``, the stream goes on where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("complete").parquet(f"{alerts}/batch_id={batch_id}")

    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    rows = spark.readStream.schema(AUDIT_LOG.ddl).option(*limit).parquet(log)
    matched = questions_and_failures(rows).groupBy("request_id").applyInPandasWithState(
        _match, "request_id long, agent_name string, failed_at string, asked_at string, user string, request_message string, complete boolean",
        KNOWN, "append", GroupStateTimeout.NoTimeout)
    writer = matched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def error_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts written so far, one for each failed request."""
    written = "request_id long, agent_name string, failed_at string, asked_at string, user string, request_message string"
    if not table_exists(spark, alerts):
        return spark.createDataFrame([], ALERTS)
    rows = spark.read.schema(f"{written}, batch_id long, complete boolean").parquet(alerts)
    done, waiting = rows.where("complete"), rows.where("not complete")
    return conform(done.unionByName(waiting.join(done.select("request_id"), "request_id", "left_anti")), ALERTS)


def stream_error_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole question log until nothing is left, and return the alerts."""
    folder = work_dir(spark, "error_alerts")
    # A stream takes a folder or a pattern; the pattern also finds a table of a single file.
    stream_alerts(spark, f"{root.rstrip('/')}/audit_log.parquet*", f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    return error_alerts(spark, f"{folder}/alerts")


# Reference SQL (DuckDB) for the tests.
STREAM_ERROR_ALERTS_SQL = """
WITH failed AS (SELECT DISTINCT request_id, agent_name, created_at AS failed_at FROM audit_log
                WHERE log_type = 'RESPONSE' AND CASE WHEN json_valid(response_data) THEN response_data ->> '$.status' = 'error' END),
asked AS (SELECT DISTINCT request_id, created_at AS asked_at, request_message,
                 CASE WHEN json_valid(request_context) THEN request_context ->> '$.user' END AS user
          FROM audit_log WHERE log_type = 'REQUEST')
SELECT request_id, agent_name, failed_at, asked_at, asked.user, request_message FROM failed LEFT JOIN asked USING (request_id)
"""

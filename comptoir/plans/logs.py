"""Question-log analytics: history, usage metrics, answer attribution and log appends.

JSON payloads are kept as text in the log and parsed with Spark's JSON path
functions at read time; an unparseable payload yields nulls, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.expressions import conform, strip
from comptoir.sources.schema import AUDIT_LOG
from comptoir.sources.tables import load_tables
from comptoir.session import work_dir
from comptoir.sources.month_tables import months_in

AUDIT_LOG_COLUMNS = AUDIT_LOG.ddl


def conversation_history(spark: SparkSession, source, agent: str = "assistant-main") -> DataFrame:
    """One agent's logged requests and responses, newest first (RESPONSE before REQUEST on ties)."""
    t = load_tables(spark, source)
    out = t.raw("audit_log").where(F.col("agent_name") == F.lit(agent)).orderBy(
        F.col("created_at").desc(), F.col("request_id").desc(), F.col("log_type").desc()
    )
    return conform(out, AUDIT_LOG_COLUMNS)


def usage_metrics(spark: SparkSession, source) -> DataFrame:
    """Daily usage: requests, active users, mean response time, errors, unanswered, top question.

    The log is reduced to one row per request first (earliest request and
    response times, user, error flag), then to one row per day.
    """
    t = load_tables(spark, source)
    log = t.raw("audit_log")
    is_req = F.col("log_type") == "REQUEST"
    is_resp = F.col("log_type") == "RESPONSE"
    per = log.groupBy("request_id").agg(
        F.min(F.when(is_req, F.col("created_at"))).alias("req_at"),
        F.min(F.when(is_resp, F.col("created_at"))).alias("resp_at"),
        F.max(F.when(is_req, F.get_json_object("request_context", "$.user"))).alias("user"),
        F.max(F.when(is_resp & (F.get_json_object("response_data", "$.status") == "error"), 1)).alias("err"),
        F.min(F.when(is_req, F.lower(strip("request_message")))).alias("question"),
    ).where(F.col("req_at").isNotNull())
    per = per.withColumn("day", F.to_date("req_at")).withColumn(
        "secs", F.timestamp_diff("MICROSECOND", F.col("req_at"), F.col("resp_at")) / F.lit(1_000_000.0)
    )
    daily = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user").alias("active_users"),
        F.avg("secs").alias("mean_response_seconds"),
        F.count("err").alias("errors"),
        F.count(F.when(F.col("resp_at").isNull(), 1)).alias("unanswered"),
    )
    q = per.where(F.col("question").isNotNull()).groupBy("day", "question").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("question").asc())
    top = q.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select(
        "day", F.col("question").alias("top_question")
    )
    out = daily.join(top, "day", "left")
    return conform(
        out,
        "day date, requests bigint, active_users bigint, mean_response_seconds double, errors bigint, "
        "unanswered bigint, top_question string",
    )


#: Citation markers in answer texts, checked case-insensitively, and the source each names.
CITATION_MARKERS = [("[warehouse data", "warehouse"), ("[lakehouse data", "lakehouse")]
#: Tool-call types and the source each stands for.
TOOL_SOURCES = {"mcp_call": "warehouse", "data_agent_call": "lakehouse"}
#: End marker of generated SQL, and the longest SQL excerpt kept without it.
SQL_END_MARKER = "/* generated */"
SQL_MAX_CHARS = 600


def attribute_answers(spark: SparkSession, source) -> DataFrame:
    """Data sources used by each answer, and the SQL its detail tool ran.

    All array work uses higher-order functions on the row, so it runs inside
    whole-stage code generation with no Python.
    """
    t = load_tables(spark, source)
    r = t.raw("agent_responses")
    text = F.lower(F.col("output_text"))
    from_text = F.filter(
        F.array(*[F.when(F.instr(text, m) > 0, F.lit(s)) for m, s in CITATION_MARKERS]), lambda x: x.isNotNull()
    )
    tool_map = F.create_map(*[F.lit(x) for kv in TOOL_SOURCES.items() for x in kv])
    from_tools = F.array_distinct(
        F.filter(F.transform(F.col("output"), lambda x: tool_map[x["type"]]), lambda x: x.isNotNull())
    )
    sources = F.when(F.size(F.coalesce(from_text, F.array())) > 0, from_text).otherwise(
        F.coalesce(from_tools, F.array().cast("array<string>"))
    )
    first_sql = F.try_element_at(
        F.filter(
            F.col("output"),
            lambda x: (x["type"] == "mcp_call") & (F.regexp_instr(x["output"], F.lit("(?i)select")) > 0),
        ),
        F.lit(1),
    )["output"]
    o = F.col("_o")
    p = F.regexp_instr(o, F.lit("(?i)select"))
    g = F.instr(o, SQL_END_MARKER)
    cut = F.when(g > p, F.substr(o, p, g - p)).otherwise(F.substr(o, p, F.lit(SQL_MAX_CHARS)))
    sql = F.replace(F.replace(cut, F.lit("\\n"), F.lit("\n")), F.lit("\\u003e"), F.lit(">"))
    out = r.withColumn("_o", first_sql).withColumn("sources", sources).withColumn(
        "sql", F.when(o.isNotNull(), sql)
    )
    return conform(out, "response_id bigint, sources array<string>, sql string")


def append_log_batches(spark: SparkSession, batch: DataFrame, target: str) -> int:
    """Append log rows to ``target``, partitioned by the calendar day of ``created_at``.

    Days already present in the target are skipped, so replaying a batch adds
    nothing; JSON payloads are written byte for byte as text. Returns the
    number of days appended.
    """
    rows = conform(batch, AUDIT_LOG_COLUMNS).withColumn("batch_day", F.to_date("created_at"))
    done_days = months_in(spark, target, "batch_day")
    if done_days:
        done = spark.createDataFrame([(d,) for d in done_days], "batch_day string").select(
            F.col("batch_day").cast("date").alias("batch_day")
        )
        rows = rows.join(F.broadcast(done), "batch_day", "left_anti")
    days = rows.select("batch_day").distinct().count()
    if days:
        rows.sortWithinPartitions("batch_day", "created_at").write.mode("append").partitionBy(
            "batch_day"
        ).parquet(target)
    return days


def append_audit_log(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Append the log's daily batches to a log table and return the table.

    All pending days are appended in one write (one partition per day), which
    is the same as appending them one by one in day order; a rerun adds
    nothing. Without ``target`` a new table is made in the session's work
    folder.
    """
    t = load_tables(spark, source)
    target = target or work_dir(spark, "audit_log")
    append_log_batches(spark, t.raw("audit_log"), target)
    out = spark.read.parquet(target)
    return conform(out, AUDIT_LOG_COLUMNS + ", batch_day date")


# Reference SQL (DuckDB) for the tests.
CONVERSATION_HISTORY_SQL = """
SELECT * FROM audit_log WHERE agent_name = 'assistant-main' ORDER BY created_at DESC, request_id DESC, log_type DESC
"""

USAGE_METRICS_SQL = """
WITH r AS (
  SELECT request_id,
         min(created_at) FILTER (WHERE log_type = 'REQUEST') AS req_at,
         min(created_at) FILTER (WHERE log_type = 'RESPONSE') AS resp_at,
         max(CASE WHEN log_type = 'REQUEST' THEN try(json_extract_string(request_context, '$.user')) END) AS usr,
         max(CASE WHEN log_type = 'RESPONSE' AND try(json_extract_string(response_data, '$.status')) = 'error' THEN 1 END) AS err,
         min(CASE WHEN log_type = 'REQUEST' THEN lower(trim(request_message)) END) AS q
  FROM audit_log GROUP BY request_id HAVING req_at IS NOT NULL),
d AS (SELECT req_at::DATE AS day, count(*) AS requests, count(DISTINCT usr) AS active_users,
             avg(epoch_us(resp_at) - epoch_us(req_at)) / 1e6 AS mean_response_seconds, count(err) AS errors,
             count(*) FILTER (WHERE resp_at IS NULL) AS unanswered FROM r GROUP BY 1),
t AS (SELECT req_at::DATE AS day, q, count(*) AS n FROM r WHERE q IS NOT NULL GROUP BY 1, 2),
top AS (SELECT day, q AS top_question FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, q) AS k FROM t) WHERE k = 1)
SELECT d.*, top.top_question FROM d LEFT JOIN top USING (day)
"""

APPEND_AUDIT_LOG_SQL = "SELECT *, created_at::DATE AS batch_day FROM audit_log"

ATTRIBUTE_ANSWERS_SQL = """
WITH items AS (
  SELECT response_id, unnest(output) AS it, unnest(generate_series(1, len(output))) AS pos FROM agent_responses),
text_src AS (
  SELECT response_id,
         list_filter([CASE WHEN strpos(lower(output_text), '[warehouse data') > 0 THEN 'warehouse' END,
                      CASE WHEN strpos(lower(output_text), '[lakehouse data') > 0 THEN 'lakehouse' END], lambda x: x IS NOT NULL) AS s
  FROM agent_responses),
tool_src AS (
  SELECT response_id, list(src ORDER BY first_pos) AS s FROM (
    SELECT response_id, CASE it.type WHEN 'mcp_call' THEN 'warehouse' WHEN 'data_agent_call' THEN 'lakehouse' END AS src,
           min(pos) AS first_pos
    FROM items WHERE it.type IN ('mcp_call', 'data_agent_call') GROUP BY 1, 2) GROUP BY 1),
first_sql AS (
  SELECT response_id, arg_min(it.output, pos) AS o FROM items
  WHERE it.type = 'mcp_call' AND strpos(lower(it.output), 'select') > 0 GROUP BY 1),
cut AS (
  SELECT response_id, o, strpos(lower(o), 'select') AS p, strpos(o, '/* generated */') AS g FROM first_sql)
SELECT r.response_id,
       CASE WHEN len(t.s) > 0 THEN t.s ELSE coalesce(ts.s, []::VARCHAR[]) END AS sources,
       replace(replace(CASE WHEN c.g > c.p THEN substr(c.o, c.p, c.g - c.p) ELSE substr(c.o, c.p, 600) END,
                       '\\n', chr(10)), '\\u003e', '>') AS sql
FROM agent_responses r JOIN text_src t USING (response_id) LEFT JOIN tool_src ts USING (response_id)
LEFT JOIN cut c USING (response_id)
"""

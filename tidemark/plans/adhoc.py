"""Ad-hoc read-only SQL for trusted callers: a text screen and a capped runner.

The screen applies the query tool's text rules: surrounding white space and
trailing semicolons are removed, the first word (after leading parentheses) must
be SELECT or WITH, and none of the write keywords may occur as a whole word
anywhere, even inside a literal or comment.  The runner wraps accepted text in a
subquery with a row cap, so a statement that is not a query fails to parse
instead of running, and cancels the Spark jobs of a query that runs too long.
It is not a sandbox: Spark SQL can still read files directly.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import STRIP_CHARS

ROW_LIMIT = 500
TIMEOUT_SECONDS = 10.0
# Queries that run at the same time.
AT_ONCE = 8

# Statement keywords that make a text a write; refused wherever they occur as words.
FORBIDDEN_KEYWORDS = [
    "INSERT", "UPDATE", "DELETE", "DROP", "TRUNCATE", "ALTER",
    "CREATE", "GRANT", "REVOKE", "COPY", "VACUUM", "MERGE",
]
_FORBIDDEN_PATTERN = r"(?iu)(?<![\p{L}\p{N}_])(" + "|".join(FORBIDDEN_KEYWORDS) + r")(?![\p{L}\p{N}_])"
_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in STRIP_CHARS) + "]"
_FIRST_WORD = f"^\\(*{_WS}*([^\\s{_WS[1:-1]}]*)"


def cleaned_sql(sql_text: Column) -> Column:
    """Text without surrounding white space and trailing ';'; null when nothing is left."""
    text = F.regexp_replace(F.btrim(F.coalesce(sql_text, F.lit("")), F.lit(STRIP_CHARS)), ";+$", "")
    return F.when(text != "", text)


def screen(requests: DataFrame, text_col: str = "sql_text") -> DataFrame:
    """Per request: ``accepted``, ``cleaned_sql`` and ``reason``."""
    cleaned = cleaned_sql(F.col(text_col))
    first = F.upper(F.regexp_extract(cleaned, _FIRST_WORD, 1))
    keyword = F.upper(F.regexp_extract(cleaned, _FORBIDDEN_PATTERN, 1))
    reason = (
        F.when(cleaned.isNull(), F.lit("empty"))
        .when(~first.isin("SELECT", "WITH"), F.lit("not a SELECT or WITH query"))
        .when(cleaned.rlike(_FORBIDDEN_PATTERN), F.concat(F.lit("forbidden keyword "), keyword))
    )
    return requests.select(
        "*", reason.isNull().alias("accepted"), cleaned.alias("cleaned_sql"), F.coalesce(reason, F.lit("accepted")).alias("reason")
    )


def check_sql(spark: SparkSession, sql: str) -> str:
    """The cleaned text of an acceptable query; ``ValueError`` otherwise."""
    row = screen(spark.createDataFrame([(sql,)], "sql_text string")).first()
    if not row.accepted:
        raise ValueError(f"query refused: {row.reason}")
    return row.cleaned_sql


def run_select_query(spark: SparkSession, sql: str, limit: int = ROW_LIMIT, timeout: float = TIMEOUT_SECONDS) -> list[Row]:
    """Run a read-only query over the registered views; at most ``limit`` rows.

    Jobs still running after ``timeout`` seconds are cancelled and the call fails
    with ``ValueError``; so do refused texts and SQL errors.
    """
    text = check_sql(spark, sql)
    sc = spark.sparkContext
    tag = f"adhoc-{uuid.uuid4().hex}"
    done = threading.Event()

    def cancel_late_jobs() -> None:
        # a query may be between two jobs when its time is up, so go on until it ends
        if not done.wait(timeout):
            while not done.wait(0.2):
                sc.cancelJobsWithTag(tag)

    # tags belong to the calling thread, so queries of other threads are not cancelled
    sc.addJobTag(tag)
    sc.setInterruptOnCancel(True)
    threading.Thread(target=cancel_late_jobs, daemon=True).start()
    try:
        return spark.sql(f"SELECT * FROM ({text}) AS _q LIMIT {int(limit)}").collect()
    except Exception as exc:
        raise ValueError(f"query failed: {exc}") from exc
    finally:
        done.set()
        sc.removeJobTag(tag)


def run_side_by_side(
    spark: SparkSession, texts: list[str], limit: int = ROW_LIMIT, timeout: float = TIMEOUT_SECONDS
) -> list[list[Row] | ValueError]:
    """Run several queries at the same time; the rows of each, or its error, in the order of the texts.

    Every query has its own time limit, so a slow one neither delays nor ends another
    while there are free slots.
    """
    def answer(sql: str) -> list[Row] | ValueError:
        try:
            return run_select_query(spark, sql, limit, timeout)
        except ValueError as refused:
            return refused

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(answer, texts))

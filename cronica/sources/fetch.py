"""Fetching URLs on the executors through a transport the caller supplies.

The distinct URLs are spread over ``partitions`` tasks, which also caps how many requests
run at once; each task calls ``transport(url)`` for its URLs and records the HTTP status,
the body decoded as UTF-8, or the error text.  Requests are side effects inside a lazy
plan, so the result must be stored before it is used twice (a task retry or a second
action would otherwise fetch again).

:func:`collect_politely` is for whole collection runs: it limits the requests to one host, asks again where
a request failed, and keeps all answers, so that a run can stop and go on at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cronica.session import ship_package
from cronica.sources.committed import commit_batch, read_committed

FETCH_SCHEMA = "url string, status int, body string, error string"

# A transport takes a URL and returns (status, body bytes or text); it may raise.
Transport = Callable[[str], tuple[int, bytes | str | None]]

ANSWERS = "url string, n_intentos int, status int, html string, error string"


def _fetch_batches(batches: Iterator[pd.DataFrame], transport: Transport) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        statuses, bodies, errors = [], [], []
        for url in pdf["url"]:
            try:
                status, body = transport(url)
                if isinstance(body, bytes):
                    body = body.decode("utf-8", errors="replace")
                statuses.append(status)
                bodies.append(body)
                errors.append(None)
            except Exception as exc:
                statuses.append(None)
                bodies.append(None)
                errors.append(str(exc) or type(exc).__name__)
        yield pd.DataFrame({"url": pdf["url"], "status": pd.Series(statuses, dtype="Int32"),
                            "body": bodies, "error": errors})


def fetch_urls(df: DataFrame, transport: Transport, url_col: str = "url", partitions: int | None = None) -> DataFrame:
    """One row per distinct URL with ``status``, ``body`` and ``error`` from the transport."""
    ship_package(df.sparkSession)
    urls = df.select(df[url_col].alias("url")).where("url IS NOT NULL").distinct()
    if partitions:
        urls = urls.repartition(partitions, "url")
    return urls.mapInPandas(lambda it: _fetch_batches(it, transport), FETCH_SCHEMA)


def fetch_to_table(df: DataFrame, transport: Transport, path: str, url_col: str = "url",
                   partitions: int | None = None) -> DataFrame:
    """Fetches each distinct URL once and stores the responses at ``path`` (which must be new).

    Returns a scan of the stored responses, so later steps never repeat a request.
    """
    fetch_urls(df, transport, url_col, partitions).write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def collect_politely(requests: DataFrame, transport: Callable[[dict], tuple[int | None, bytes | str | None]], table: str,
                     per_host: int = 2, attempts: int = 3, parts: int = 1) -> DataFrame:
    """The last answer for every distinct URL: url, n_intentos (requests so far), status, html and error.

    A request succeeds with status 200 and a body; any other is repeated, up to ``attempts`` in all.  ``transport`` gets the
    row of ``requests`` as a dictionary, with the number of this request (from 1) as ``n_intentos``; columns
    beside ``url`` can carry headers or the like.

    Never more than ``per_host`` requests to one host run at once on the whole cluster: its URLs are dealt into that many
    lanes, and each lane is worked through by a single task.  Speculative execution would break this and is refused.

    Answers are kept in ``table`` after each round of requests.  A run that starts again with the same table goes on from
    there and asks for no finished URL.  With more ``parts``, URLs are dealt into that many parts which finish
    one after the other, so a crash loses less.
    """
    spark = requests.sparkSession
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError("speculative execution would send requests twice: turn spark.speculation off")
    ship_package(spark)
    wanted = requests.where("url is not null").dropDuplicates(["url"])
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))

    def ask(request: Row) -> tuple[int | None, str | None, str | None]:
        try:
            status, body = transport(request.asDict(recursive=True))
            return (None if status is None else int(status),
                    body.decode("utf-8", errors="replace") if isinstance(body, bytes) else body, None)
        except Exception as exc:
            return None, None, str(exc) or type(exc).__name__

    # Called nondeterministic, so that Spark neither repeats a request nor moves it out of its lane.
    answer = F.udf(ask, "status int, html string, error string", useArrow=False).asNondeterministic()

    for part in range(parts):
        own = wanted.where(F.pmod(F.xxhash64("url"), F.lit(parts)) == part)
        for number in range(1, attempts + 1):
            # A URL is due for this request if the one before failed and no later one was sent.
            sent = (read_committed(spark, table, ANSWERS).groupBy("url")
                    .agg(F.max("n_intentos").alias("sent"), F.max(_succeeded()).alias("done")))
            due = (own.join(sent, "url", "left").where((F.coalesce("sent", F.lit(0)) == number - 1) & ~F.coalesce("done", F.lit(False)))
                   .drop("sent", "done"))
            lane = F.pmod(F.xxhash64("url"), F.lit(per_host))
            lanes = due.withColumn("n_intentos", F.lit(number)).repartition(host, lane)
            answers = (lanes.select("url", "n_intentos", answer(F.struct(*lanes.columns)).alias("answer"))
                       .select("url", "n_intentos", "answer.*"))
            commit_batch(spark, answers, table)
    last = F.max_by(F.struct("n_intentos", "status", "html", "error"), "n_intentos").alias("last")
    return (read_committed(spark, table, ANSWERS).join(wanted.select("url"), "url", "left_semi")
            .groupBy("url").agg(last).select("url", "last.*"))


def _succeeded() -> Column:
    return (F.coalesce("status", F.lit(0)) == 200) & F.col("html").isNotNull()

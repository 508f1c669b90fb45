"""Routing control requests to job specifications.

The service accepts requests under ``/kafka/`` (case-sensitive, no trailing
slash):

==========  ==================================  ===========================
method      path                                job
==========  ==================================  ===========================
POST        ``column/{field}``                  ``enrich_field``
DELETE      ``column/{field}``                  ``drop_field``
POST        ``filter/{field}/{op}/{literal}``   ``filter_field``
POST        ``breakaway/{seconds}``             ``breakaway_alert``
POST        ``connectors/{name}/{topic}``       ``export_topic``
DELETE      ``connectors/{name}``               ``delete_connector``
GET         ``connectors``                      ``list_connectors``
==========  ==================================  ===========================

Path segments are URL-decoded.  A request is refused with ``not_found`` when
no route has its shape, ``method_not_allowed`` when a route has the shape but
not the method, ``bad_encoding`` for undecodable segments and
``bad_seconds`` when the idle threshold is not a 32-bit integer.  Accepted
requests may carry a ``warning`` for parameters that make a job match
nothing or everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.filters import OPERATOR_NAMES, OPERATORS

PREFIX = "/kafka/"
INT_MIN, INT_MAX = -2147483648, 2147483647


def _decode(segment: Column) -> Column:
    """The segment with %XX sequences decoded; NULL when they are no valid UTF-8. A plus sign stays one."""
    decoded = F.try_url_decode(F.regexp_replace(segment, r"\+", "%2B"))
    # Each invalid sequence reads as U+FFFD, which the segment may also hold itself.
    mark = F.lit("\ufffd")
    own = F.regexp_count(segment, F.lit("(?i)\ufffd|%EF%BF%BD"))
    return F.when(F.regexp_count(decoded, mark) <= own, decoded)


def _encode(text: Column) -> Column:
    """As the jobs name their streams: everything but letters, digits and ``_.-~`` as %XX."""
    return F.replace(F.replace(F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")),
                               F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def route_job_requests(requests: DataFrame) -> DataFrame:
    """One row per request: the job it starts, its parameters, or why it is refused."""
    path, method = F.col("request_path"), F.col("http_method")
    under = path.startswith(PREFIX)
    raw = F.when(under, F.split(F.substring(path, F.lit(len(PREFIX) + 1), F.length(path)), "/", -1))
    staged = requests.withColumn("_tl_raw", raw).withColumn(
        "_tl_seg", F.transform("_tl_raw", _decode)
    )
    seg = F.col("_tl_seg")
    n = F.size(F.col("_tl_raw"))
    head = F.get(seg, 0)
    blank = F.exists(F.col("_tl_raw"), lambda s: s == "")
    undecodable = F.exists(seg, lambda s: s.isNull())

    shape = (
        F.when(~under | blank, None)
        .when((head == "column") & (n == 2), "column")
        .when((head == "filter") & (n == 4), "filter")
        .when((head == "breakaway") & (n == 2), "breakaway")
        .when((head == "connectors") & (n == 3), "connector_create")
        .when((head == "connectors") & (n == 2), "connector_delete")
        .when((head == "connectors") & (n == 1), "connector_list")
    )
    job = (
        F.when((shape == "column") & (method == "POST"), "enrich_field")
        .when((shape == "column") & (method == "DELETE"), "drop_field")
        .when((shape == "filter") & (method == "POST"), "filter_field")
        .when((shape == "breakaway") & (method == "POST"), "breakaway_alert")
        .when((shape == "connector_create") & (method == "POST"), "export_topic")
        .when((shape == "connector_delete") & (method == "DELETE"), "delete_connector")
        .when((shape == "connector_list") & (method == "GET"), "list_connectors")
    )
    seconds_text = F.when(shape == "breakaway", F.get(seg, 1))
    seconds_ok = seconds_text.rlike(r"^[+-]?[0-9]{1,10}$") & F.coalesce(
        seconds_text.try_cast("bigint").between(INT_MIN, INT_MAX), F.lit(False))
    reason = (
        F.when(shape.isNull(), "not_found")
        .when(job.isNull(), "method_not_allowed")
        .when(undecodable, "bad_encoding")
        .when((shape == "breakaway") & ~seconds_ok, "bad_seconds")
    )
    field = F.when(shape.isin("column", "filter"), F.get(seg, 1))
    op = F.when(shape == "filter", F.get(seg, 2))
    literal = F.when(shape == "filter", F.get(seg, 3))
    seconds = F.when(shape == "breakaway", seconds_text.try_cast("bigint").cast("int"))
    connector = F.when(shape.startswith("connector_") & (n >= 2), F.get(seg, 1))
    topic = F.when(shape == "connector_create", F.get(seg, 2))
    numeric_literal = literal.try_cast("double")
    warning = (
        F.when((shape == "filter") & ~op.isin(*OPERATORS), "operator_matches_nothing")
        .when((shape == "filter") & (op != "=")
              & (numeric_literal.isNull() | F.isnan(numeric_literal)
                 | (F.abs(numeric_literal) == float("inf"))), "literal_matches_nothing")
        .when((shape == "breakaway") & (seconds < 0), "negative_seconds_alerts_every_update")
    )
    op_name = F.coalesce(*(F.when(op == o, n) for o, n in OPERATOR_NAMES.items()), _encode(op))
    output = (
        F.when(job == "enrich_field", F.concat(F.lit("add_stream_"), _encode(field)))
        .when(job == "drop_field", F.concat(F.lit("delete_stream_"), _encode(field)))
        .when(job == "filter_field", F.concat_ws("_", F.lit("filter_stream"), _encode(field), op_name,
                                                 _encode(literal)))
        .when(job == "breakaway_alert", F.concat(F.lit("breakaway_stream_"),
                                                 seconds.cast("string"), F.lit("sec")))
        .when(job == "export_topic", F.concat(topic, F.lit("_processed")))
    )
    accepted = reason.isNull()
    return staged.select(
        "request_id", "received_at", "http_method", "request_path",
        F.when(accepted, job).alias("job"),
        F.when(accepted, field).alias("field"),
        F.when(accepted, op).alias("operator"),
        F.when(accepted, literal).alias("literal"),
        F.when(accepted, seconds).alias("seconds"),
        F.when(accepted, connector).alias("connector"),
        F.when(accepted, topic).alias("topic"),
        F.when(accepted, output).alias("output_topic"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, warning).alias("warning"),
    )

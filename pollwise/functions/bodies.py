"""Expressions over the JSON text of service responses.

Bodies are kept as raw JSON text so that key presence stays visible:
``{}`` and ``{"value": null}`` both parse to a NULL field, but only the
second is an error.  All tests run JVM-side inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that end a run; compared exactly, case and spaces included.
TERMINAL_STATUSES = ["Completed", "Failed", "Cancelled"]
# Statuses that show the service has started the run.
STARTED_STATUSES = ["InProgress", "Completed", "Failed", "Cancelled"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_object(body: Column | str) -> Column:
    """True when the whole text is one valid JSON object (NULL text is not one).

    Spark's parsers stop at the end of the first value. Inside an object, text after the value can only be
    more fields, and inside an array only more elements, so a text that is alone in both is whole.
    """
    text = _col(body)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_object = F.from_json(F.concat(F.lit('{"text":'), text, F.lit(',"end":0}')), "end int", strict).getField("end") == 0
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & in_object & in_array, F.lit(False))


def _names(body: Column, key: str) -> Column:
    """True when the object at the start of the text holds ``key``."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), key), F.lit(False))


def has_key(body: Column | str, key: str) -> Column:
    """True when the whole text is a JSON object holding ``key`` (any value)."""
    return is_object(body) & _names(_col(body), key)


def http_failed(code: Column | str) -> Column:
    """An HTTP code that is missing or at least 400."""
    return F.coalesce(_col(code) >= 400, F.lit(True))


def log_values(log_body: Column | str) -> Column:
    """The ``value`` array as strings: JSON null stays NULL, other
    non-strings become their JSON text.  NULL when absent, null or not an array."""
    return F.from_json(_col(log_body), "value array<string>").getField("value")


def log_error(log_http: Column | str = "log_http", log_body: Column | str = "log_body") -> Column:
    """The log fetch failed or returned an unusable body.  A body without
    ``value`` is fine (no lines); ``value`` null or not an array is not."""
    body = _col(log_body)
    bad_value = _names(body, "value") & log_values(body).isNull()
    return http_failed(log_http) | ~is_object(body) | bad_value


def status_error(
    log_err: Column | str = "log_error",
    status_http: Column | str = "status_http",
    status_body: Column | str = "status_body",
) -> Column:
    """The status fetch failed or was unusable.  Never set when the log fetch
    failed, because the status is then not read."""
    return ~_col(log_err) & (http_failed(status_http) | ~is_object(status_body))


def string_field(body: Column | str, key: str) -> Column:
    """The value under ``key`` when it is a JSON string, else NULL."""
    v = F.try_variant_get(F.try_parse_json(_col(body)), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_text_field(body: Column | str, key: str) -> Column:
    """A string value as is, any other JSON value as its text, null as NULL."""
    return F.from_json(_col(body), f"`{key}` string").getField(key)


def reported_status(errored: Column | str, status_body: Column | str = "status_body") -> Column:
    """The status string a poll reported, NULL on a fetch error or when absent."""
    return F.when(~_col(errored), string_field(status_body, "status"))


def is_terminal(status: Column | str) -> Column:
    """Exactly Completed, Failed or Cancelled; false for NULL and variants."""
    return F.coalesce(_col(status).isin(TERMINAL_STATUSES), F.lit(False))

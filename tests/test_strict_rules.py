"""Rules for bodies, poll numbers and saved sessions, on made-up rows."""

from __future__ import annotations

import pytest
from pollwise.functions import bodies
from pollwise.operators import runs
from pollwise.sources import lakehouse

POLL = "workspace_id string, item_id string, run_id string, poll_seq long, request_id string, polled_at timestamp, ingested_at timestamp, log_http int, log_body string, status_http int, status_body string"


@pytest.mark.parametrize(
    ("text", "valid"),
    [("{}", True), (' {"a": "it\'s", "a": 1} \n', True), ('{"a":1} trailing', False), ("{\'a\':1}", False), ('{"a":\'b\'}', False), ('{"a":1},{"b":2}', False), ("[]", False), ('{"a":', False), (None, False)]
    + [('{},"z":1', False), ("{}],[{}", False), ('{"a":NaN}', False), ('{"a":"x\ty"}', False), ("", False), (" ", False), ('{},"end":0} {', False)],
)
def test_only_one_whole_valid_object_counts(spark, text, valid):
    df = spark.createDataFrame([(text,)], "body string")
    assert df.select(bodies.is_object("body")).first()[0] is valid


def test_polls_with_unusable_numbers_are_left_out(spark):
    rows = [("w", "i", "r", seq, "q", None, None, 200, '{"value":["x"]}', 200, '{"status":"Completed"}') for seq in (-1, 0, 3, 1 << 32)]
    events = runs.run_log_events(spark.createDataFrame(rows, POLL)).collect()
    assert [(e.poll_seq, e.kind) for e in sorted(events, key=lambda e: e.event_seq)] == [(3, "log"), (3, "status")]


def test_a_session_that_changed_tenant_is_read_once(spark, tmp_path):
    schema = "tenant_id string, enterprise_id string, log_session_id string, message string"
    for tenant in ("default", "own"):
        saved = spark.createDataFrame([(tenant, "e", "s", "one"), (tenant, "e", "s", "two")], schema)
        lakehouse.save_session_logs(saved, str(tmp_path))
    found = lakehouse.read_session_logs(spark, str(tmp_path), schema).collect()
    assert sorted((r.tenant_id, r.message) for r in found) == [("own", "one"), ("own", "two")]

"""pollwise: job-run telemetry on Spark.

Turns overlapping log and status responses of many job runs into ordered,
de-duplicated events and one outcome per run, in batch and as Structured
Streaming jobs; tags and saves setup session logs; publishes tables into
bronze, silver and gold lakehouse layers; and lists deployment file trees
as inventory tables.  Every operator is a DataFrame -> DataFrame function.
"""

RUN = ["workspace_id", "item_id", "run_id"]
ITEM = ["workspace_id", "item_id"]

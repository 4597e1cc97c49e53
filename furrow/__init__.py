"""furrow: farm operations analytics as Spark DataFrame and Structured Streaming jobs.

Machine telemetry is cut at field borders and grouped into field events with
coverage maps; rain-gauge counters are repaired and rolled up by hour;
satellite and weather feeds are upserted and analysed; work-order snapshots
are diffed into machine commands; and an inbox of self-describing envelopes
is decoded into typed rows with validation, archive and retention.
"""

__version__ = "0.1.0"

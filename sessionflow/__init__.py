"""sessionflow: batch and streaming enrichment and analytics of session events on Spark.

Raw session events arrive as JSON messages on a topic. Each is decoded, validated,
resolved from its coordinates to a country, labelled accepted or rejected and given a
UTC time text, then published to a processed topic and appended to an archive table.
The same DataFrame transforms serve batch jobs and Structured Streaming queries, and the
analytics operators answer breakdown, time-series, distinct-count and top-k questions
over the archive.

Subpackages:

* ``functions``  column expressions (JSON typing, coordinate rounding, UTC time text)
* ``operators``  DataFrame -> DataFrame transforms (decode, enrich, aggregate, audit)
* ``sources``    tables, topics and the geo lookup; replay-safe sinks
* ``streaming``  Structured Streaming jobs built from the same operators
* ``plans``      named end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"

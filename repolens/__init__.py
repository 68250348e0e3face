"""repolens: Spark-native ingest and reporting for source-code repository listings.

The library collects JSON listings of an organization's repositories, turns them into
messages on a topic, ingests those messages (batch or Structured Streaming) into an
insert-only repository table, and computes grouped reports over that table.

Sub-packages:

* ``functions``  -- column expressions (owner from URL, creation year, payload parsing)
* ``sources``    -- readers and writers (organization list, topic, tables, fetches)
* ``operators``  -- DataFrame -> DataFrame transforms (parse, clean, de-duplicate, anti join)
* ``plans``      -- reports, audits and batch jobs built from the operators
* ``streaming``  -- Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"

"""flowmatch: signature-based detection over network traffic, written as Spark DataFrame jobs.

Packets come in as capture files, raw frames or decoded TCP segments. They are decoded,
reassembled into per-direction byte streams, normalized to text and matched against rule
feeds (literal contents, header tests and regular expressions). Alerts come out as ordinary
tables, in batch or with Structured Streaming.

Modules:

- ``sources``: capture files, frame and segment tables, rule feeds.
- ``functions``: column expressions (byte fields, addresses, payload normalization) and the
  small per-row helpers that run on executors (multi-pattern search, Python-dialect regexes).
- ``operators``: DataFrame -> DataFrame steps (decode, flows, rules, matching, detection, alerts).
- ``plans``: whole batch jobs that read inputs and write tables.
- ``streaming``: live reassembly and detection with Structured Streaming.
"""

__version__ = "0.1.0"

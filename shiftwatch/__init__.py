"""Rollout analytics on Spark: from nested client telemetry to served report tables.

Modules:

- `spec`: components, reason catalogs, attempt rules and the old-app segment;
- `functions`: column expressions (time buckets, code decoding, version lookup);
- `sources`: declared schemas, scans and the live/stable source view;
- `operators`: unpivot, per-client rollups, histograms, joins, attempt numbering;
- `plans`: the nine reports and the analyses built on them;
- `serving`: live and stable tables, daily appends, restatements and views;
- `streaming`: keeping today's live tables current from streams;
- `jobs`: runnable jobs over a folder of ping tables.
"""

__version__ = "0.1.0"

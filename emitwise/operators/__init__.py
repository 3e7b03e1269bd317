"""Reusable DataFrame operators.

* ``ordered``: ordered statistics within groups that split hot groups into
  value ranges (``ordered_stats``), whole-group statistics joined back
  (``group_stats``), null-safe joins and ``materialize``.
* ``aggregates``: latest record per key, duplicate keys, approximate distinct
  counts that are exact on small groups.
* ``relational``: table changes (delete, update, retype, truncate) and
  relational building blocks (rename, qualify, sort, union, dense keys).
* ``incremental``: high-water-mark filter and key merge with SQL ``MERGE``
  semantics.
* ``quality``: declared data checks and their report.
"""

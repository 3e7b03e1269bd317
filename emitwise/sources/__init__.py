"""Readers and writers.

* ``csv``: fixed-schema CSV reading with rejected-line capture, previews,
  typing of text fields, CSV writing.
* ``tables``: raw table scans, the shared folder, the layered ``Warehouse``.
"""

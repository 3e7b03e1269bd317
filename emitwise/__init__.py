"""emitwise: emissions and logistics warehouses as Spark jobs.

The package turns untidy raw feeds (facility emissions CSV files, order and
shipment records, steel plant emissions with ownership links, three waste
feeds and a small CRM extract) into cleaned layers, star schemas, marts and
data-quality reports, all with the DataFrame API so that Catalyst plans the
work and it scales out with the cluster.

Layout:

* ``functions``  column expressions (null tokens, safe casts, hash keys, ...)
* ``sources``    readers and writers (CSV with fixed schemas, raw tables)
* ``operators``  reusable DataFrame operators (skew-safe ordered windows,
                 dense surrogate keys, dedup, incremental merge, checks)
* ``plans``      the warehouse pipelines and their reports
* ``streaming``  Structured Streaming versions of the loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

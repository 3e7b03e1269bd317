"""The warehouse projects.

* ``facilities`` / ``facility_jobs`` / ``reports``: facility emissions CSV to
  bronze, silver, star schema and window reports.
* ``fulfillment``: orders and shipments to the fulfillment mart.
* ``steel``: steel emissions attributed to owners, rankings and benchmarks.
* ``waste``: three waste feeds to an incrementally loaded fact and benchmarks.
* ``crm``: CRM files and account hierarchies.
* ``*_sql``: reference SQL (DuckDB) used by the tests.

Functions named ``*_job`` (and the report functions in ``facility_jobs``)
take a session and the folder of raw tables.
"""

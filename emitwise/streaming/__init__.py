"""Structured Streaming versions of the loads.

* ``facility_stream``: facility files typed into bronze through the file sink.
* ``fulfillment_stream``: clean orders and the fulfillment mart over all records that have arrived.
* ``waste_stream``: the waste fact fed from landing files, one run per landing month.
"""

"""DataFrame transformations shared by batch and streaming jobs.

Parameter naming conventions:

* ``history``: nested orders with ``timestamp`` and ``date``; rows with the same ``order_id`` are
  duplicates.
* ``enriched``: one row per order and industry, each with the order's full amount.
* ``profiles``: one row per customer with its ``industries``, from ``build_customer_profiles``.
* ``messages``: ``message_id``, ``received_at`` and the raw ``payload``.
"""

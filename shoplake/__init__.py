"""shoplake: retail analytics, feature and churn-model jobs written as Spark DataFrame plans.

The package turns an online shop's raw operational tables (customers, orders, order lines,
payments, shipments, support tickets, web events, an order change log, scoring requests and
monitoring samples) into staging tables, customer and product marts, point-in-time-correct
feature snapshots, a random-forest churn model with its scores, data-quality results and drift
reports. Everything is a function from DataFrames to DataFrames so that Catalyst plans it and
the work spreads over the cluster.

Layout:
    sources    table schemas, readers, versioned table store, syncs
    functions  column expressions and small numeric helpers (p-values)
    operators  reusable relational operators (as-of join, running totals, top-k, checks)
    plans      the business jobs: staging, marts, reports, features, model, quality, pipeline
    streaming  Structured Streaming jobs (event ingest, running behaviour counts, scoring)
"""

DEFAULT_AS_OF = "2024-07-01 00:00:00"

"""parcelflow: Spark-native curation and analytics for delivery operations data.

The package lands orders, inventory, order-status events and courier GPS pings,
curates them into typed tables, and derives operational reports from them.
Everything is expressed with DataFrame and Structured Streaming primitives so
Catalyst plans the work and the same code scales from a laptop to a cluster.

Layout:
    functions/  Column -> Column expressions (parsing, canonical values, geo)
    sources/    readers for landed tables, CSV folders, JDBC, documents, streams
    sinks/      curated-table, snapshot and micro-batch writers
    operators/  DataFrame -> DataFrame building blocks (dedupe, joins, tracks)
    plans/      the batch jobs and reports, one function per job
    streaming/  the Structured Streaming jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

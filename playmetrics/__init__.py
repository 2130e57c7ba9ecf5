"""Game-log analytics on Spark DataFrames and Structured Streaming.

The package turns raw game server logs, IP-to-province rules, an action
stream, payment records and exported access documents into daily player KPIs
(new and active players, retention, sessions, play time), player
breakdowns (province, gender, level), cheat alerts and revenue figures.

Layout:

* ``sources``   -- readers that turn raw tables into typed rows plus rejects.
* ``functions`` -- column expressions shared by the readers and operators.
* ``operators`` -- DataFrame-to-DataFrame building blocks (metrics, joins).
* ``sinks``     -- writers for day-keyed tables, snapshots, catalog tables
  and key-value alert stores.
* ``plans``     -- end-to-end jobs over a data folder, one per report.
* ``streaming`` -- continuous jobs: cheat monitor, revenue monitor, ingest.
"""

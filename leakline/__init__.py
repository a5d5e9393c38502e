"""leakline: personal-data leak audits of source-code tables, as Spark jobs.

``sources`` reads the code, change-feed and policy tables (and source
trees); ``parsing`` turns each file into policy-free statement facts on
the executors; ``operators`` decide visibility, definitions, reads,
policy matches, reaching definitions, propagation and findings with
DataFrame expressions, joins, windows and aggregations; ``plans`` composes
them into jobs over a snapshot, the change feed and repository views;
``streaming`` keeps results current as the change feed streams in.
"""

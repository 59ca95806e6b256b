"""Jobs per data domain.

Each module holds DataFrame-level functions with the logic, ``(spark,
data_dir)`` entry points that read the stored tables, and, where a result can
be stated in SQL, a constant giving that SQL for DuckDB over the same tables:

- ``consent``: raw web events with consent tokens, hourly metrics and reports;
- ``trips``: taxi trips and zones, demand, durations, validation, a model;
- ``stock``: point-of-sale sales and snapshots, thresholds and stock-outs;
- ``answers``: learner answer logs through a relational database;
- ``councils``: council lists enriched with price and volume lookups;
- ``names``: free-text name cleaning and deduplication.
"""

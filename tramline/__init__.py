"""tramline: public-transit feed and regional-indicator analytics on Apache Spark.

Library layout:

* ``functions``  - column expressions: time zones, service dates, geometry, labels.
* ``sources``    - readers and decoders: stored tables, landed GTFS-Realtime
  snapshots, GTFS text files and archives, drifted Parquet days.
* ``operators``  - DataFrame-to-DataFrame transformations: arrivals, delays,
  reliability, schedule expansion, data quality, scorecards.
* ``plans``      - jobs over a data folder, including the ones that write
  tables (warehouse loads, merges, re-ingestion, archives).
* ``streaming``  - Structured Streaming forms of ingestion, windows and state.
"""

from tramline.session import local_session

__all__ = ["local_session"]

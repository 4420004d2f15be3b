"""citylake: turn raw city feeds (crime reports, rental listings, guest reviews)
into clean, documented analytical tables with Spark.

Layers:

* ``sources``   read feed tables, parse fetched landing files, bronze CSV io;
* ``functions`` column expressions (validation, parsing, time, addresses);
* ``operators`` reusable DataFrame operators (geocoding, recurrence, merges, ...);
* ``plans``     the jobs: silver tables, reports, gold tables, incremental loads;
* ``streaming`` Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"

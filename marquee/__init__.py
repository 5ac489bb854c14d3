"""marquee: movie-ratings and film-catalogue analytics on Apache Spark.

The library turns raw daily vote files and film metadata into query-ready
tables with plain DataFrame and Spark SQL operations:

* ``sources``   readers for daily vote files, raw vote lines and header CSVs,
  plus the JSON export sink;
* ``functions`` column expressions (id trimming, number parsing, cast JSON);
* ``operators`` DataFrame -> DataFrame building blocks (latest vote, averages,
  ratings view, actor statistics, audits, sketches, models);
* ``plans``     end-to-end jobs: the day-partitioned vote store with day
  replacement and resumable ingest, the ratings job and the actor ranking;
* ``streaming`` Structured Streaming variants of ingest and aggregation.
"""

__version__ = "0.1.0"

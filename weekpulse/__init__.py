"""weekpulse: weekly marketing-performance analytics on Apache Spark.

Vendor spend exports (affiliate networks) and conversion exports (attribution
tools) are cleaned, aligned to each campaign's reporting weeks and joined into
one KPI row per campaign, week and affiliate.  Trends, rankings, risk zones,
audits and short templated summaries are computed from that table.  Every
operator is a lazy DataFrame transformation, so Catalyst plans the whole job.

Subpackages:

* ``functions`` - column expressions (file-name parsing, weeks, ids, ratios)
* ``sources``   - readers and writers (Parquet tables, CSV export trees, JDBC,
  catalog tables, read-only SQL, sheet grids)
* ``operators`` - reusable relational steps (calendar joins, filters,
  aggregates, window analytics, ranking)
* ``plans``     - the end-to-end jobs built from those steps
* ``streaming`` - file-stream and incremental variants of the weekly jobs
"""

__version__ = "0.1.0"

"""mediaflow: turn captured news and social-media crawl data into clean tables with Spark.

The input is what a crawler already captured (search listings, article pages, API payloads, client
dumps of posts and crawl logs). The output is typed, deduplicated tables, the requests still to
fetch, and crawl-health reports. Fetching itself is left to other tools.

Layout:

- ``sources``: explicit-schema readers for the captured tables.
- ``functions``: column expressions (text, dates, counts, URLs) and the HTML selector helper.
- ``operators``: DataFrame -> DataFrame operators, grouped by domain.
- ``plans``: end-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``.
- ``streaming``: Structured Streaming versions of the ingest and log jobs.
"""

__version__ = "0.1.0"

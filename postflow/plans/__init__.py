"""Named jobs and reports, each a function ``(spark, base)`` of the folder holding the
stored tables (``pin_topic``, ``pin_archive``, ``pin_data``, ``post_requests``).

* ``topic_metrics``: batch reports over the topic (categories, profiles, tags, quality)
* ``topic_streams``: streaming jobs over the topic (archive, serving, upsert, windows)
* ``serving_history``: reports over the serving table and its partitioned copy
* ``archive_jobs``: compaction, cleaning, schema discovery and backfill of the archive
* ``api_requests``: validation, publishing and traffic of the posting API
* ``tag_graph``: PageRank, tag clusters and similar profiles
* ``category_model``: the category classifier

DuckDB SQL stating what a report returns sits beside it as ``<NAME>_SQL``.
"""

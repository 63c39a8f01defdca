"""postflow: ingest, clean and analyse social-media post events with Spark.

Post records arrive as JSON on a topic, are archived as raw objects and cleaned
into a serving table. The package reads, validates and cleans them on batch and
streaming input alike, and computes popularity, trend and data-quality reports.
See ``postflow.plans`` for the named jobs.
"""

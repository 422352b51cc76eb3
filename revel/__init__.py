"""revel: Spark-native batch analytics for review-site exports.

The package turns raw review, user and business exports into analysis-ready
tables and reports, entirely as Spark DataFrame plans:

* ``revel.sources``   - JSON Lines / JSON array / Parquet / delimited-text
                        readers and writers, catalog registration.
* ``revel.functions`` - column-level helpers: date parsing, safe dict-literal
                        parsing, struct flattening, text keys, sentiment.
* ``revel.operators`` - DataFrame -> DataFrame building blocks: projection and
                        renaming, first-row-per-key, semi joins, sampling,
                        sketches, data-quality checks.
* ``revel.plans``     - the entity jobs (business, user, review), the wide
                        review table, the end-to-end flow and the reports.
* ``revel.streaming`` - Structured Streaming variants of the review jobs.
"""

__version__ = "0.1.0"

"""flowtally: card-transaction, message-stream and table/text analytics on Spark.

Every operator is a plain function over DataFrames (or Columns) so that it composes with
``DataFrame.transform`` and runs the same on a batch table and on a Structured Streaming
DataFrame.  The modules are:

* ``flowtally.functions``  column expressions: money, swipe time, tokens, message fields, HTML rates
* ``flowtally.operators``  DataFrame -> DataFrame steps: enrichment, cleaning, reports, text, monitors
* ``flowtally.sources``    table, CSV, stream and message-topic readers
* ``flowtally.sinks``      CSV/text/Parquet writers, upsert logs, topic publishing, request senders
* ``flowtally.streaming``  long-running jobs: ingest, monitors, running totals, incremental export
* ``flowtally.plans``      named end-to-end jobs of the form ``job(spark, root) -> DataFrame``
"""

__version__ = "0.1.0"

"""Named end-to-end jobs: ``job(spark, root) -> DataFrame`` over the tables in ``root``.

Constants ending in ``_SQL`` state, in DuckDB SQL over the same tables (registered as views
under their table names), what the job beside them returns; the tests compare the two.
"""

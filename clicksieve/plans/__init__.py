"""Jobs and reports.

A ``run_*`` function is a job: it takes input and output paths and writes tables. Every other public function is
a query taking ``(spark, data_dir)``, where ``data_dir`` holds the tables of :mod:`clicksieve.sources.tables`. A query
that is backed by a job runs it in a scratch folder and returns the job's output. The ``*_sql`` modules provide
reference implementations in plain DuckDB SQL, which the tests compare with the Spark plans.
"""

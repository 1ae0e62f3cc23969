"""Named jobs: each takes a session and a folder of tables and returns a DataFrame.

Jobs whose result can be stated in SQL carry that SQL beside them as a
constant named ``<JOB>_SQL``; it runs in DuckDB over the same tables and
serves as the jobs' test.
"""

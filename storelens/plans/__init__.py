"""Ready-made reports, one module per business domain.

Each report is a function of DataFrames (and parameters) returning a DataFrame, plus a job
function of ``(spark, data_dir)`` that reads the tables from ``data_dir`` and runs it. Reports
that build a derived table for later reports write it through ``storelens.sources.TableStore``.
Where a report's result can be stated in SQL, the module carries that SQL as a constant named for
what it computes; the tests run it on DuckDB and compare.
"""

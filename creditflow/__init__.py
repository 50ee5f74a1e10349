"""creditflow: loan-application intake, statement extraction and credit scoring on Spark.

The package is a set of plain DataFrame functions:

* ``sources``   – typed readers for the raw tables, the document stage, and a
  versioned table store with atomic replace and idempotent appends.
* ``functions`` – column expressions (amount parsing, document keys, time
  parsing, scorecard ladders, model-reply parsing).
* ``operators`` – DataFrame -> DataFrame jobs (identity cleaning, extraction,
  matching, scoring, factsheets, data-quality reports, analytics, model calls).
* ``plans``     – the named queries: each reads a data folder and returns a
  DataFrame, composing operators into one Catalyst plan.
* ``streaming`` – Structured Streaming jobs that keep the derived tables current.
"""

__version__ = "0.2.0"

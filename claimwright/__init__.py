"""claimwright: Spark DataFrame jobs for cleaning, reconciling and reporting on
medical-claim records whose relational columns sit beside a flat JSON payload.

Layout:
  sources/    table and text-drop readers, feed parsers, writers
  functions/  column expressions (text, money, dates, payload maps)
  operators/  DataFrame -> DataFrame building blocks (mutations, alerts,
              cleaning, held bills, routing, export, enrollment)
  plans/      end-to-end jobs and named queries over a folder of tables
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

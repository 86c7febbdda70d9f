"""linkrank: link-graph ingest, damped link ranking and run-log analytics on Spark.

The package turns raw RDF triple dumps into adjacency files, ranks pages with a
fixed number of damped rounds that drop pages receiving nothing, and analyses the
history of ranking runs (manifest, timing files, rank outputs, output listing).
Every operator is a function from DataFrames to DataFrames built from Spark's own
functions, so Catalyst plans and distributes the work.

Layout:
  sources/    readers and writers: line files, adjacency CSV, run-log artefacts
  functions/  column expressions shared by the operators
  operators/  DataFrame operators: ingest, graph statistics, ranking, run analytics
  plans/      end-to-end jobs and named queries over a folder of tables
  streaming/  incremental versions of the ingest and run-report jobs
"""

__version__ = "0.1.0"

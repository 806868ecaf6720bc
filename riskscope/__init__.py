"""What-if intervention outcome scoring on Spark.

Given subjects, the cases they are reported in, life-area scores per case, a catalogue of
interventions and an export of past intervention outcomes, the package builds candidate rows
(every complete profile paired with every active intervention), loads and quarantines the
outcome history, encodes features, trains a random forest on other subjects' history and
returns the predicted probability of reoffending per candidate row.

Subpackages:

* ``sources``   – declared-schema readers (Parquet, CSV, JDBC) and the JSON sink.
* ``functions`` – column expressions: birth-date parsing, age, label normalisation, validators.
* ``operators`` – DataFrame-to-DataFrame building blocks (candidates, history load, encoding,
  forest, graph components, lateness).
* ``plans``     – complete jobs over a folder of source tables, one function per report or
  scoring run.
* ``streaming`` – Structured Streaming versions of the ingest, candidate and scoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

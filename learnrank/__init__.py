"""learnrank: offline recommendation and learning analytics on Spark.

From an interaction log, an item catalogue, enrolments and assessment results the
library profiles the data, splits it by time, restricts each learner's candidates
to the courses they are enrolled in, produces top-K recommendations and scores them
with precision, recall, NDCG and hit rate. Every step is a DataFrame job.

Sub-packages:

- ``sources``: table schemas, Parquet and CSV readers, split persistence, result sinks.
- ``functions``: column expressions shared by the operators.
- ``operators``: relational building blocks (log, split, pools, ranking, metrics).
- ``models``: recommenders that add a score to candidate pairs.
- ``plans``: end-to-end jobs that read the tables and return one DataFrame.
- ``streaming``: incremental versions of the click aggregates.
"""

__all__ = ["config", "session"]

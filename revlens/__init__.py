"""revlens: review analytics on Spark.

Composable DataFrame operators and MLlib pipelines for large tables of
business reviews: ingest and clean raw reviews, profile them, turn text into
TF-IDF features, predict star ratings, segment reviewers by behaviour and
forecast each business's monthly rating.

Operators take DataFrames and column names and return DataFrames; they never
create a session. Jobs that write results take their targets as arguments.
"""

__version__ = "0.1.0"

"""emberline: property and area fire-risk analytics on Spark.

The package cleans and links assessment, inspection, incident, lien and
census tables, builds entity profiles and point-in-time panels, trains and
evaluates tree classifiers on time-ordered splits, and publishes scores for
reporting. Every job is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the work runs where the data lives.

Layout:
    sources    - declared schemas and readers/writers for the raw tables
    functions  - Column-level helpers (text scrubbing, dates, bands)
    operators  - generic DataFrame operators (profiles, censoring, ordered
                 scans, evaluation, models, feature selection)
    plans      - the domain jobs; each public job takes (spark, root) where
                 root is a folder of parquet tables
    streaming  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

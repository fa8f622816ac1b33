"""quarry: star-schema loading, data quality and statistics on Spark DataFrames.

Subpackages:

* ``sources``   - readers for raw tables and delimited files, the snapshot table store.
* ``functions`` - column-level helpers (calendar attributes, date keys, text clean-up,
  Student t probabilities).
* ``operators`` - reusable DataFrame operators (deduplication, surrogate keys, joins,
  cleaning, imputation, profiling, reshaping, statistics, models, checks).
* ``plans``     - the jobs built from the operators: warehouse loads, star queries and
  the analysis studies (credit approvals, indicators, order totals, survey, recruits).
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"

"""layerflow: layered, rule-checked banking tables on Spark.

Raw lender loads (clients, loans, collateral, market quotes) become typed and
masked *parsed* tables, cleansed *refined* tables and aggregated *curated*
tables, each checked by SQL data-quality rules before and after a
date-partitioned Parquet write.  Reports over the sources and layers answer
exposure, duplication, freshness and market questions.  Everything is built
from DataFrame operations so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"

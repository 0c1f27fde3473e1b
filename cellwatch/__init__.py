"""Mobile network analytics on Apache Spark.

Feeds are ingested into raw (bronze) tables, cleaned into keyed (silver) tables and aggregated into
daily (gold) tables. Detectors flag anomalous cells, and triage turns each anomaly into a report.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""corpusflow: clean, profile and classify a labelled article corpus on Spark.

The package is a set of functions that take and return DataFrames:

* :mod:`corpusflow.functions` - column expressions (cleaning, tokens, hashes, stop words);
* :mod:`corpusflow.operators` - cleaning, profiles, sampling, features, the classifier, evaluation;
* :mod:`corpusflow.sources` - CSV export parsing, CSV files, landing and incremental ingest;
* :mod:`corpusflow.plans` - multi-step jobs: train-evaluate-interpret and the full analysis run;
* :mod:`corpusflow.streaming` - Structured Streaming jobs over the submission and review feeds;
* :mod:`corpusflow.jobs` - every job as a function of ``(spark, tables_dir)``.

The caller supplies the ``SparkSession``; nothing here starts one.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""sigmanet: train and apply sigmoid feed-forward networks on Spark DataFrames.

The package reads labelled tab-separated digit lines (or any table of feature
vectors), validates and types them, trains fully connected networks with
sigmoid units on every layer by full-batch L-BFGS on the mean half squared
error, scores rows, extracts hidden-layer values, exposes weights as tables and
evaluates predictions.  All heavy work runs as Spark jobs: column expressions
for parsing and metrics, Arrow-batched NumPy for the network, and partial sums
merged on executors for gradients.

Sub-packages:

* ``functions`` - column expressions (line format, vectors, weight layout)
* ``sources``   - tables, text files and snapshot folders
* ``operators`` - the network kernel, forward pass, gradient, L-BFGS and the
  ``pyspark.ml`` estimator and model
* ``plans``     - the jobs and reports built from those parts
* ``streaming`` - Structured Streaming versions of ingest, scoring and monitors
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python UDFs that call into this package run on executors without it installed.

    Functions and modules of the package are pickled by value into each UDF,
    the way ``cloudpickle`` ships code defined in a notebook.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

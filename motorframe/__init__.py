"""motorframe: Spark jobs that turn captured vehicle-marketplace responses into typed tables.

Sub-packages:
  sources    typed readers for the capture, request, attempt and rule tables; ingestion
  functions  reusable column expressions (labels, numbers, text, URLs, rule lookups)
  operators  DataFrame-in, DataFrame-out jobs (extraction, mapping, normalisation, ...)
  plans      whole pipelines and the job functions bound to a folder of tables
  streaming  Structured Streaming versions of ingestion, deduplication and retry state
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python functions to executors by value.

    The few Python steps (the HTML pass, two Arrow-batched helpers) then run on
    executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

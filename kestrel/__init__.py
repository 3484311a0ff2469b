"""kestrel: analytics jobs on Spark, from raw tables to statistical findings
and ranked recommendations.

Subpackages:

- ``functions``: column expressions (keyed randomness, text, dates, vectors,
  distribution tails).
- ``operators``: generic ``DataFrame -> DataFrame`` operators by family.
- ``sources``: scans, sinks, catalog tables and output locations.
- ``plans``: the jobs over the raw tables, one function per job.
- ``streaming``: incremental versions of jobs that run on arriving rows.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to executors inside the task closures, so
    UDFs and per-partition functions run on workers without an installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""nestflow: validated, enriched team statistics from nested JSON records on Spark.

The library turns raw football team reports (a team name, a score and an ordered
list of scorers) into one stats row per report, or into one dead-letter row that
names the step and the exception that rejected it. Every operator is a plain
DataFrame transformation, so Catalyst plans the whole job and nothing passes
through the Spark driver.

Layout:

* ``functions``  column expressions (array aggregates, JSON parsing, text forms)
* ``operators``  DataFrame-to-DataFrame steps (routing, lookups, team stats,
  players, sketches, graph components, guarded Python maps)
* ``sources``    readers for tables, JSON lines, JSON array files, slogan files
* ``sinks``      checked appends, partition overwrite, the error log
* ``plans``      the named jobs and reports over a folder of stored tables
* ``streaming``  topic and file-arrival streaming jobs
"""

import sys

from pyspark import cloudpickle

from nestflow.session import build_session, scratch_path

# Python functions shipped to executors (Pandas UDFs, guarded maps) are pickled
# with the library code they call, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "scratch_path"]

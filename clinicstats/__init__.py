"""clinicstats: outpatient registration analytics on Spark.

The library is a set of DataFrame-to-DataFrame functions over the
``registrations`` feed (plus the department catalog, the doctor roster and
raw clinic uploads).  Every function takes and returns lazy DataFrames built
from Spark's built-in operators, so filters and column pruning reach the
scan and the caller's session decides parallelism.

Sub-packages:

* ``functions`` -- column expressions: time-text parsing, trimming, age bands,
  exact half-up money and percentage rounding, pseudonyms.
* ``sources``   -- table readers, CSV load and export, clinic upload parsing,
  the synthetic registration generator.
* ``operators`` -- reports, profiles, history (repeats, current versions),
  cleaning and validation, patient, department, time-series and model jobs.
* ``plans``     -- multi-step jobs that write tables: the report suite,
  incremental current-table merges, quarantine, partitioned and
  de-identified exports.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
* ``jobs``      -- one function per named job taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

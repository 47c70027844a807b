"""faultscope: equipment fault and downtime analytics on Apache Spark.

Raw machine logs become fault and resume events, faults are paired with the
first later resume of their asset into incidents, incidents are kept as a
per-cause history, and a least-squares line of downtime on the mean of the
previous five downtimes estimates how long the latest fault of every series
will keep the machine down.

Subpackages:

* ``functions``  column expressions (parsing, naming rules, unit conversion)
* ``sources``    readers and writers (tables, log text, history CSV, report)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one function per result
* ``streaming``  the same jobs as Structured Streaming queries
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

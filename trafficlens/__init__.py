"""trafficlens: brute-force detection over network traffic metadata, on Spark.

Two independent detection approaches run as Spark jobs:

* threshold detectors over connection and packet logs, per host and
  10-minute epoch (connection count, packet count, short connections,
  equal-sized and similar-sized responses), keyed by server or client,
  in batch or as Structured Streaming queries;
* a flow classifier: five per-flow group-count features, mean imputation,
  a random forest (MLlib) and accuracy / precision-recall / ROC evaluation.

Sub-packages: ``sources`` (readers, loaders and sinks), ``functions``
(column expressions), ``operators`` (reusable DataFrame transforms),
``plans`` (detectors, features, model and evaluation jobs) and
``streaming`` (continuous versions of the detectors and ingestion).
"""

__version__ = "0.1.0"

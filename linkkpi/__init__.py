"""Radio-link performance analytics on Spark.

Reads radio-link power and RF input power feeds, as landed tables or as
delivered files in batch or as a stream; validates, filters and enriches
them into typed fact tables; joins them into hourly and daily signal-level
KPIs; and serves rollups by network element or equipment type.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (tables and delivered files), ``sinks`` (the table
store and file exports), ``plans`` (load, refresh and runnable jobs) and
``streaming`` (the checkpointed inbox stream).
"""

__version__ = "0.1.0"

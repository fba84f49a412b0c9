"""kwledger: a Spark-native ledger of monthly keyword search volumes.

Two feeds deliver keyword volumes per market desk ("sheet") each month. The
library validates the delivered workbooks, merges the feeds (the secondary feed
wins), joins the keyword catalog, works out the reporting month from the volume
header, and inserts new keyword-months into a partitioned master table without
ever changing a recorded row. Reports, time-series analytics and streaming jobs
sit on the same operators.
"""

__version__ = "0.1.0"

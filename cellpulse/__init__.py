"""cellpulse: battery-cell cycler analytics on Spark.

Cleans and merges charge/discharge logs of many manufacturers (OEMs),
identifies unlabelled signals by physical relationships, measures each
cell's capacity and DC internal resistance, compares manufacturers, and
estimates state of health (SOH) and state of power (SOP) from charging data
with cross-validated random forests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, aggregates and joins, so plans stay inside Catalyst
and whole-stage code generation and scale with the cluster.
"""

__version__ = "0.1.0"

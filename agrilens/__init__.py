"""agrilens: Spark jobs for wholesale produce-market and weather data.

The package turns raw market feeds (daily settlements, live auction trades,
legacy grid auctions) and weather feeds (short-range forecasts, warnings) into
typed tables, price trends, trade-flow graphs, price alerts and warning
messages.  Every transform is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans it and the same code serves batch and
Structured Streaming.

Sub-packages:

* ``functions``  column expressions shared by the transforms
* ``sources``    readers and writers: tables, API pages, files, sinks
* ``operators``  staging, prices, flows, alerts, weather, incremental merges
* ``plans``      whole jobs that read a folder of tables and chain operators
* ``streaming``  Structured Streaming versions of the poll-driven chains
"""

__version__ = "0.1.0"

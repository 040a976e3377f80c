"""depotflow: sales, stock and delivery analytics on Spark DataFrames.

The library models an order, stock and delivery system with regional
distribution centres (RDCs). Every operator is a function from DataFrames to
DataFrames; request tables (orders placed, stock moves, payments, sign-ins)
are applied in bulk in ``seq`` order, so one batch gives the same tables as
replaying the requests one at a time.

Packages:

- ``sources``   declared table schemas, strict readers, CSV/text/snapshot sinks
- ``functions`` column expressions (display texts, keys, time parsing) and
                request helpers (copies, last-wins, id assignment)
- ``operators`` reports, listings, cleaning jobs and bulk table changes
- ``plans``     runnable jobs: read the tables under a root folder and
                return one result DataFrame each
- ``streaming`` Structured Streaming versions of the stateful jobs
"""

from depotflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]

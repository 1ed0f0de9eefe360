"""supplylens: supply-chain and financial analytics for a vehicle maker, on Spark.

The package turns raw extracts of sales (ERP), purchasing (P2P), shipping (MES),
freight (TMS), warehouse (WMS) and payroll (HR) systems into monthly KPIs, cost
reports, reconciliations, data-quality checks, bill-of-materials requirements and
stock policies. Every job is a DataFrame-in, DataFrame-out function built from
Spark's own operators, so Catalyst plans, prunes and distributes the work.

Layout:

* ``sources``   typed table catalog, CSV ingest, table sinks
* ``functions`` Column builders (calendar, ids, amounts, classification)
* ``operators`` reusable relational steps (order lines, pricing, BOM, windows)
* ``plans``     the business jobs (KPIs, reports, checks, derivations, planning)
* ``streaming`` incremental versions of the revenue, shipment and freight jobs
* ``jobs``      one ``(spark, source_dir)`` entry point per job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""ledgerlens: quarterly claims-expense analytics for health-plan operators on Apache Spark.

The library turns landed accounting statements (delimited text, workbooks and ZIP
archives, or lines already split out of them) and the operator registry into claims
totals per operator and quarter, validates and enriches them, merges them into three
typed warehouse tables and answers growth, regional, ranking and lookup questions.

Every step is a function from DataFrames to a DataFrame, so Catalyst sees one plan
from scan to answer:

* ``ledgerlens.functions``  column rules (identifiers, amounts, dates, text, periods)
* ``ledgerlens.sources``    readers for tables, raw files, listing pages and stage files
* ``ledgerlens.operators``  ledger, registry, validation, warehouse and analytics steps
* ``ledgerlens.plans``      end-to-end jobs and the named queries over a table folder
* ``ledgerlens.streaming``  incremental versions of totals, validation and loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

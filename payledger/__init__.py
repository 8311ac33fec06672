"""Weekly accounts-payable reporting on Spark.

Selects the newest of a folder's timestamped ledger extracts, cleanses
accounting-style amounts, dates, account codes and transaction types,
classifies each line with ordered rules, totals accrued purchases,
adjustments, bills and payments per vendor over a date range, and rolls a
wide weekly sheet forward on a 4-5-4 fiscal calendar.

Sub-packages:

- ``functions``: Column -> Column expressions (cleansing, rules, fiscal weeks)
- ``operators``: DataFrame -> DataFrame steps (filters, summaries, audit, sheet)
- ``sources``: extract folders, snapshot catalogue, delimited reads and writes
- ``plans``: whole jobs over a folder of tables
- ``streaming``: the streaming quarantine of unusable lines
"""

__version__ = "0.1.0"

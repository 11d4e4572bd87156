"""leadledger: partner reconciliation and billing on Spark.

A lead-generation business forwards leads to lenders and card issuers and
bills them per lead, per disbursal or per card.  Each month every partner
sends a statement; this library matches the statements against our lead log,
audits them (duplicates, unknown ids, wrong score bands, fee variance),
recomputes the fee from rule tables and produces ledgers, exception tables,
cohort summaries and invoice lines.

Everything is a lazy DataFrame transformation: jobs take DataFrames and a
period, return DataFrames, and only sinks trigger execution.
"""

__version__ = "0.1.0"

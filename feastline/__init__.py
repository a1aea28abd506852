"""feastline: Spark jobs for an event-catering booking business.

Accounts and their review, a priced catalog, bookings with lines, payments and
admin notifications live as Parquet tables. The package reads them under fixed
schemas, reports on them (ledgers, balances, queues, dashboards), checks their
integrity, and applies batches or streams of requests to them.
"""

__version__ = "0.1.0"

"""timeledger: a Spark-native timesheet ETL and payroll reporting engine.

It lands client, project, employee and timesheet files as text, validates each
delivery against ordered data-quality rules, appends only new records to typed
tables with an audit trail, and reports monthly hours, pay and invoices.
"""

__version__ = "0.1.0"

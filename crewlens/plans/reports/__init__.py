"""The fifteen business reports, the job that publishes them, and ad-hoc SQL.

Means and percentages use exact rounding to two decimal places, and each report has a defined sort order.
"""

"""larder: a Spark-native loader for a food-delivery company's dimensional warehouse.

Hourly feed files (orders, support tickets, ticket status events) and full daily
copies of master data are validated, split into clean rows and quarantined
rejects, stripped of personal data, shaped into type 1 and type 2 dimensions and
into order and ticket facts with service-level measures.  Facts whose parents
have not arrived yet are parked and replayed after each daily load.

Everything is expressed with the DataFrame API so that Catalyst plans it and the
work spreads over the cluster; see README.md for the module map.
"""

__all__ = ["contracts"]

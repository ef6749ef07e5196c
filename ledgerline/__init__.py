"""ledgerline: Spark-native loading, cleaning and reporting for retail-banking data.

The library turns a mixed topic of JSON banking events into fourteen typed
detail tables, archives and replays the topic, copies and cleans warehouse
extracts, consolidates customer contacts and reports on the loaded data.
Everything is expressed with DataFrame, SQL and Structured Streaming so that
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"

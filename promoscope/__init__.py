"""promoscope: promotional-offer and loyalty-programme analytics on Spark.

The library turns three tables -- members (customers), the offer portfolio
(offers) and a raw event log -- into cleaned tables and reports: parsed
events with a per-completion validity flag, conversion funnels and reach by
offer attribute, channel and demographic band, reward cost, daily trends,
response times, imputed member profiles and k-means segments.

Every function takes and returns Spark DataFrames (or Columns); nothing
collects fact rows to the driver.
"""

#: Raised with every change to what stored tables hold, so that older ones are made anew.
__version__ = "0.3.0"

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]

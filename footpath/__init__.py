"""footpath: web-traffic KPIs and subscriber mobility analytics on Spark DataFrames."""

"""Jobs: each a function of (spark, data_dir) that reads the input tables,
runs a chain of operators and returns the result DataFrame. Jobs whose
work includes storing tables (reports, quarantine, enriched comments)
write them below the shared checkpoint folder and return what they wrote.
"""

"""metrosense: traffic, weather and air-quality analytics as Spark DataFrame jobs.

The package turns landed sensor feeds (weather station observations, PM2.5
site readings, freeway congestion collections) into typed, deduplicated
observation stores, summarises them by station and local calendar period,
finds each freeway's peak congestion, joins roads to their nearest statistical
area, monitoring stations and census counts, and runs correlation, regression
and clustering over the joined profile.

Layout:
    functions/  column expressions: time parsing, periods, text, geometry
    sources/    readers and parsers for landed payloads and reference files
    operators/  DataFrame -> DataFrame operators (filters, summaries, joins, stats)
    plans/      multi-operator plans (freeway profile, reports, harvest loads)
    streaming/  Structured Streaming versions of the harvest loads
    jobs/       entry points taking (spark, base_dir) that read the stored tables
"""

__version__ = "0.1.0"

"""Web-article analytics on Spark.

From tables (or streams) of crawled pages the library follows listing links
to article pages, extracts each article's domain, title and main content,
cleans the markup, writes a body table, an append-only catalog and a JSON
feed, and ranks word frequencies over a whole corpus or per micro-batch.
"""

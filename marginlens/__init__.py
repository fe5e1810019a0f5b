"""marginlens: company gross-margin history and energy-price sensitivity on Spark.

The package turns fetched index constituent pages and company-facts documents
into a deduplicated company-year gross-margin history, keeps that history
current as companies join and leave an index, and relates it to energy prices
and sector insolvencies.  Every operator takes and returns Spark DataFrames;
nothing is collected to the driver except bounded, aggregated results.

Layout:
  sources/    readers and writers (tables, HTML tables, JSON documents, CSV)
  functions/  column expressions shared by operators (text, numbers, dates)
  operators/  DataFrame-to-DataFrame building blocks
  plans/      end-to-end jobs that read tables by folder and write results
  streaming/  incremental jobs driven by Structured Streaming
"""

__all__ = ["constants", "schemas"]

"""shiprisk: late-delivery analytics for supply-chain order lines on Apache Spark.

The package profiles, cleans and validates raw order exports, samples and
rebalances them reproducibly, encodes model features, trains, compares and
tunes classifiers with Spark ML, and scores orders in batch or as a stream.

Layout:

* ``spec``        column names, schemas, the feature layout and vocabularies.
* ``functions``   column expressions (date parsing, key hashing, JSON wire format).
* ``sources``     table, CSV and model readers and writers.
* ``operators``   DataFrame-to-DataFrame building blocks.
* ``plans``       end-to-end jobs over a folder of Parquet tables.
* ``streaming``   Structured Streaming readers, decoders and sinks for the order feed.
"""

__version__ = "0.1.0"

"""revscope: product-review analytics on Spark.

The library cleans review records, a product catalogue and a retailer review
feed, scores review sentiment with a word-weight lexicon or a trained model, and
computes the published review reports (brand, category, price tier, review
length, recommendation and time-trend summaries) plus data-quality, profiling
and exploration helpers.  Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark SQL expressions, so the work runs distributed
and nothing but small metadata passes through the Spark driver.
"""

__version__ = "0.1.0"

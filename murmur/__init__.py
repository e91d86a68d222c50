"""murmur: Spark jobs for streams and tables of short social posts.

The package counts watchlist hashtags, assigns posts to topics from a keyword
dictionary, scores lines with a lexicon, decodes the raw feed, and keeps
running counts that can be published as snapshots or replayed as history.
Every transform is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so the same code runs over stored tables and over Structured
Streaming sources.

Layout:

* ``murmur.sources``   - table schemas, readers and raw feed decoding
* ``murmur.functions`` - column expressions: text, topics, sentiment
* ``murmur.operators`` - reusable DataFrame operators (dedup, counting, ranking,
  history, graphs, sketches, snapshots)
* ``murmur.plans``     - the named jobs, each a function of ``(spark, base_dir)``
* ``murmur.streaming`` - the continuous jobs and their sinks
"""

from murmur.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]

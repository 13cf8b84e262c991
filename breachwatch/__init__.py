"""Breach and exploited-vulnerability analytics on Spark.

The package turns landed breach disclosures, exploited-vulnerability catalog
snapshots and severity lookups into keyed tables, monthly marts and a
high-impact classifier.  Every transform is a lazy ``DataFrame -> DataFrame``
function; input and output happen only at the edges (``sources``) and each
job takes its dates (``as_of``, ``now``) as parameters.

Layout:

* ``functions``  - column expressions (parsing, flags, slugs, CVSS selection)
* ``sources``    - table loading, CSV text splitting, versioned table writes
* ``operators``  - reusable relational building blocks (keyed merge, exact
  median, forward window counts, duplicate suffixes, top-k, checks)
* ``plans``      - the jobs: ingest, enrichment, staging, marts, reports,
  sketches, the classifier and the end-to-end refreshes
* ``streaming``  - Structured Streaming versions of the merges and marts
"""

__version__ = "0.1.0"

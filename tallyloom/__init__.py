"""tallyloom: a Spark-native toolkit for migrating and reconciling legacy extracts.

The package is organised by role:

* ``functions`` - column expressions (text cleaning, match keys, dates, numbers, lists).
* ``operators`` - generic DataFrame operators (code mapping, joins, reshaping, folds, audits).
* ``sources`` - table readers, extract-file decoding and parsing, and sinks.
* ``plans`` - the migration jobs themselves, each a composition of operators over the
  source tables of one load.
* ``streaming`` - the incremental note consolidation job.
"""

__version__ = "0.1.0"

"""cosmoslab: Spark jobs for particle snapshots, halo catalogs and merger trees.

The library turns the output of a cosmological simulation (dark-matter
particles, gas cells, halo and subhalo catalogs, merger trees and the file
listing of a snapshot) into projection grids, file profiles and catalog
statistics. Every operator is a ``DataFrame -> DataFrame`` (or
``Column -> Column``) function, so one call covers every file, slab or halo
and Spark decides how to partition, shuffle and aggregate the work.

Layout:

* ``functions``  column expressions: exact binning, unit conversions, physics.
* ``sources``    table access, schema checks, file listings, grid text files.
* ``operators``  grids, profiling, catalogs, gas, merger trees, sketches.
* ``plans``      named jobs of ``(spark, root)`` that read the tables under
                 ``root`` and return a result DataFrame.
* ``streaming``  Structured Streaming versions of ingest and projection.
"""

__version__ = "0.1.0"

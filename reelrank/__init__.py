"""reelrank: ratings analytics and recommendations as Spark jobs.

The package turns a ratings log and a film catalogue into cleaned tables,
descriptive reports, text features, factor-model training runs, top-N lists
and neighbour lists.  Every operator is a function from DataFrames to
DataFrames; the heavy lifting runs in Spark (Catalyst plans, MLlib, and a few
Arrow-batched pandas kernels where block matrix arithmetic is needed).

Layout:

* ``sources``   -- table schemas, readers and writers.
* ``functions`` -- column expressions (documents, dot products, years...).
* ``operators`` -- table-in/table-out building blocks.
* ``plans``     -- named reports and jobs that read a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""clinigrid: clinical data integration and record retrieval on Apache Spark.

The library reads hospital extracts (patients, visits, lab results), checks
their keys and declared types, maps rows to FHIR-shaped resources, loads them
into a tenant-tagged resource store where the first write of an id wins, and
serves retrieval over rendered patient records: hashing embeddings, exact and
approximate nearest-neighbour joins, grounded prompts and answers from a
caller-supplied generator.  Every operator is a DataFrame-to-DataFrame
transformation; jobs that write (store, vector table, streams) take their
folders as arguments.
"""

__version__ = "0.1.0"

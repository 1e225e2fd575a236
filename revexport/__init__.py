"""revexport: export versioned content-management data at scale with PySpark.

``sources`` reads and validates the entity, revision and per-field tables; ``operators`` and
``functions`` hold the DataFrame building blocks (revision resolution, field reduction, credits,
file lookups, paging, sinks, asset copies); ``plans`` composes them into article, author and
user-defined exports, audits and incremental runs; ``streaming`` keeps the article export current
as rows arrive.
"""
